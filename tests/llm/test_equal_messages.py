"""Replies to messages that say the same. All messages are made up for these tests."""

from __future__ import annotations

from usagelens.llm.quotations import link_quotations


def _parents(spark, rows):
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    return {r.message_id: (r.parent_id, r.conversation_id) for r in found}


def test_deeper_quotations_tell_equal_messages_apart(spark):
    rows = [(1, "Is the bridge open?"), (2, "> Is the bridge open?\nThanks"), (3, "Is the paper in?"), (4, "> Is the paper in?\nThanks"),
            (5, "> > Is the bridge open?\n> Thanks\nWelcome"), (6, "> > Is the paper in?\n> Thanks\nWelcome"),
            (7, "> > Thanks\n> Welcome\nBye"), (8, "> > > Is the bridge open?\n> > Thanks\n> Welcome\nGood")]
    assert _parents(spark, rows) == {1: (None, 1), 2: (1, 1), 3: (None, 3), 4: (3, 3), 5: (2, 1), 6: (4, 3), 7: (6, 3), 8: (5, 1)}


def test_equal_openings_stay_apart(spark):
    rows = [row for i in range(0, 9000, 3) for row in ((i, "Hello"), (i + 1, f"> Hello\nHi number {i}"))]
    found = _parents(spark, rows)
    assert all(found[i] == (None, i) and found[i + 1] == (i, i) for i in range(0, 9000, 3))
