"""Statement series are built with a bounded number of rows per task."""

import re

from ledgerloom.serving.documents import statement_series
from ledgerloom.warehouse.market import open_market
from tests.deliveries import companies, entry


def test_series_share_one_join_and_partition_count_scales_with_input(
    spark, deliver, monkeypatch, capsys
):
    monkeypatch.setattr("ledgerloom.session.ROWS_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 20
    rows = [
        entry(n, "AB"[n % 2], 1900 + n // 2, sales=n) for n in range(2 * num_partitions)
    ]
    input_dir = deliver(companies=companies("A", "IDLE"), profitandloss=rows)
    series_df = statement_series(open_market(spark, input_dir))

    series_df.explain()
    assert len(re.findall(r"\w+Join ", capsys.readouterr().out)) == 1
    assert series_df.rdd.getNumPartitions() == num_partitions
    labels = [f"Mar {1900 + n}" for n in range(num_partitions)]
    assert [row[:3] for row in series_df.collect()] == [("A", "profit_loss", labels)]
