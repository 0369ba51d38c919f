"""Product-analytics marts on Spark.

Raw product events, the user and organization directories and CRM accounts
become staged tables, a daily activity mart and weekly customer scores
(AI adoption, health, reference readiness, retention risk), with data-quality
checks, incremental refresh and streaming upkeep. Everything is a DataFrame
function: Catalyst plans the work, and nothing row-sized passes through the
Python driver.
"""

__version__ = "0.1.0"
