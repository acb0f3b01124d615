"""Keywords of summaries: where their words are counted, and odd catalogue rows (all made up)."""

import math
from reelstat.plans import keywords

COLUMNS = "movie_id BIGINT, summary STRING"


def test_odd_catalogue_rows(spark):
    # a movie listed twice, one without an id, and summaries without words
    rows = [(1, "Ship ship sea"), (1, "sea gulls"), (None, "Sea"), (2, None), (3, "... !"), (4, "")]
    found = keywords.summary_keywords(spark.createDataFrame(rows, COLUMNS))
    assert {tuple(row) for row in found.collect()} == {
        (1, 1, "ship", round(2 * math.log(2), 6)),
        (1, 2, "gulls", round(math.log(2), 6)),
        (1, 3, "sea", 0.0),
        (None, 1, "sea", 0.0),
    }
    assert keywords.summary_keywords(spark.createDataFrame([], COLUMNS)).isEmpty()
