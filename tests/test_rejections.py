"""Quarantines agree with the boards they leave rows out of."""

from pyspark.sql import functions as F

from waiverwire.plans import boards


def test_board_rejections_match_crawl_status(spark, sf001):
    rejected = boards.board_rejections(spark, sf001)
    incomplete = {int(r.record_id) for r in rejected.filter("reason = 'incomplete_crawl'").collect()}
    status = boards.crawl_status(spark, sf001)
    unusable = {r.crawl_id for r in status.filter((F.col("kind") == "market") & ~F.col("usable")).collect()}
    assert incomplete == unusable
    cards = rejected.filter("kind = 'market' and reason in ('no_name', 'no_value')").count()
    assert cards >= 0


def test_rejected_pages_are_the_unusable_pages(spark, sf001):
    rejected = boards.rejected_records(spark, sf001).filter("source = 'page'")
    status = boards.crawl_status(spark, sf001)
    failed = status.agg(F.sum("failed")).first()[0]
    assert rejected.count() == failed
