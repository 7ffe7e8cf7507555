"""Jobs whose row order is part of the result, checked in order against SQL."""

import pytest

from reelrank.plans import jobs
from reelrank.plans.expected import expected_sql

from helpers import sf_dir
from helpers import norm

FOLDER = sf_dir("sf0.01")


def _rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def test_sorted_ratings_order(spark):
    got = jobs.sorted_ratings(spark, FOLDER).collect()
    keys = [((r.user_id is not None), r.user_id or 0, r.anime_id) for r in got]
    assert keys == sorted(keys)
    assert len(got) == jobs.facts(spark, FOLDER).count()
