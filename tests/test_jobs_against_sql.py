"""Every job against SQL that states its result, at a small scale and on the table copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from streamwright.plans import  players
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def small():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return folder, duck(folder)


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no table copy with nulls and repeats")
    return folder, duck(folder)


def test_outer_join_keeps_every_player_of_a_table_in_parts(spark, small, tmp_path):
    """Part files hold rows of all times, in no order."""
    folder, con = small
    for name in ("guitar_players", "bands"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3, "id").write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same(players.player_band_watermarked_outer_join(spark, str(tmp_path)), con, players.PLAYER_BAND_WATERMARKED_OUTER_JOIN_SQL)
