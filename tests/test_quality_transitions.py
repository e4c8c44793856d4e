"""Quality transitions on hand-made samples, with blocks small enough to cut through them."""

from __future__ import annotations

from tagspark.operators.quality import quality_transitions
from tests.helpers import at, sample, samples_df, utc

GOOD, UNCERTAIN, BAD, BAD_TOP = 0, 1 << 30, 2 << 30, 3 << 30


def test_transitions_inside_and_across_blocks(spark):
    rows = [
        sample("a", 0, 1.0, GOOD, seq=1),
        sample("a", 1, 1.0, UNCERTAIN, seq=2),  # same 10 s block: Good -> Uncertain
        sample("a", 2, 1.0, UNCERTAIN, seq=3),
        sample("a", 95, 1.0, BAD_TOP, seq=4),  # several empty blocks later: Uncertain -> Bad
        sample("a", 120, 1.0, BAD, seq=5),  # both Bad: no change
        sample("a", 130, 1.0, BAD, seq=6),
        sample("a", 130, 1.0, GOOD, seq=9),  # a later correction at the same time wins: Bad -> Good
        sample("a", 130, 1.0, GOOD, seq=9),  # exact repeat
        sample("b", 5, None, BAD, seq=7),  # first sample of a tag: no change
    ]
    got = quality_transitions(samples_df(spark, rows), block_seconds=10).collect()
    assert sorted((r.node_id, utc(r.timestamp), r.from_severity, r.to_severity) for r in got) == [
        ("a", at(1), "Good", "Uncertain"),
        ("a", at(95), "Uncertain", "Bad"),
        ("a", at(130), "Bad", "Good"),
    ]
