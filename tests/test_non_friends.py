"""Everyone that a user is not linked with is a long list, which has to be stored in little room."""

import os

from folioflow.operators import friends
from folioflow.sources.schemas import SCHEMAS


def test_names_repeat_within_a_file_so_that_it_stays_small(spark, tmp_path):
    traders = spark.range(4000).selectExpr("id", "md5(cast(id as string)) username", "'' email", "cast(null as timestamp_ntz) reg_date")
    found = friends.non_friends(traders.limit(300).select("username"), spark.createDataFrame([], SCHEMAS["friend_edges"]), traders)
    found.write.option("parquet.dictionary.page.size", 100_000).parquet(str(tmp_path / "out"))  # room for 2,700 names
    assert spark.read.parquet(str(tmp_path / "out")).count() == 300 * 3999
    assert sum(f.stat().st_size for f in os.scandir(tmp_path / "out") if f.name.endswith(".parquet")) < 3_000_000
