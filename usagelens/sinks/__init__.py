"""Writers: views, versioned tables, upserts and partitioned daily stores."""
