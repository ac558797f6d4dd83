"""Numbered lists of the folders that make up a table."""

from tillroll.sources.manifest import Manifest


def test_latest_list_counts_and_older_ones_stay(spark, scratch):
    manifest = Manifest(spark, f"{scratch}/versions")
    assert manifest.versions() == [] and manifest.read() == {}
    assert manifest.publish({"parts": ["ä"]}) == 1
    assert manifest.publish({"parts": ["ä", "b"]}) == 2
    assert manifest.read() == {"parts": ["ä", "b"]}
    assert manifest.read(1) == {"parts": ["ä"]}
    assert Manifest(spark, f"{scratch}/versions").versions() == [1, 2]
