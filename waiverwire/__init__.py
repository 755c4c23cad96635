"""waiverwire: fantasy-football player valuation and roster advice on Spark.

The library turns landed web pages, league payloads and stored board files into
scored player boards, links the boards by fuzzy name matching, compares and
blends their values, and recommends add/drop swaps for every owner of every
league. Every job is a DataFrame plan; Python runs on executors only to parse
HTML and stored CSV text and to score candidate name pairs.
"""

__all__ = ["session"]
