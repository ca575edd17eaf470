"""A catalogue job after its input has changed."""
import shutil

from reelrules.plans import catalog_jobs


def test_changed_input_is_loaded_anew(spark, data_root, tmp_path):
    source = tmp_path / "source"
    shutil.copytree(f"{data_root}/sf0.001", source, ignore=lambda d, names: [
        n for n in names if n.split(".")[0] not in ("name_basics", "title_basics", "title_ratings", "title_principals", "title_crew")])
    (source / "title_basics.parquet").chmod(0o644)
    source.chmod(0o755)
    before = catalog_jobs.clean_title(spark, str(source)).count()
    titles = spark.read.parquet(f"{data_root}/sf0.001/title_basics.parquet").where("crc32(tconst) % 2 = 0").toPandas()
    titles.to_parquet(source / "title_basics.parquet")
    assert 0 < catalog_jobs.clean_title(spark, str(source)).count() < before
