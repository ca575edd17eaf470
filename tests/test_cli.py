"""The command-line runner writes a job's result by name."""

import pytest

from reelrules.__main__ import jobs, main


def test_cli_runs_a_job(spark, data_root, tmp_path):
    assert "genre_rules_relational" in jobs() and "credit_name_baskets" not in jobs()
    out = str(tmp_path / "rules")
    main(["raw_row_counts", f"{data_root}/sf0.001", out, "--size-shuffles"])
    counts = {r.table_name: r.rows for r in spark.read.parquet(out).collect()}
    assert counts["title_basics"] > 0 and len(counts) == 8


def test_cli_takes_mining_thresholds(spark, data_root, tmp_path):
    out = str(tmp_path / "itemsets")
    main(["genre_itemsets", f"{data_root}/sf0.001", out, "--support", "0.2"])
    assert spark.read.parquet(out).where("support < 0.2").isEmpty()
    with pytest.raises(SystemExit):
        main(["raw_row_counts", f"{data_root}/sf0.001", out, "--support", "0.2"])
