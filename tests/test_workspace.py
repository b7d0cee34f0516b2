from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from panelworks.workspace import cleanup_intermediates, save, get_shared_root


def cluster_without_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_save_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with save(spark.range(5), highest=F.max("id")) as saved:
        assert Path(saved.folder).parents[1] == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert (saved.rows, saved.metrics, saved.frame.count()) == (
            5,
            {"highest": 4},
            5,
        )
    assert not Path(saved.folder).exists()


def test_cleanup_intermediates_preserves_other_data_in_shared_root(spark):
    intermediate = save(spark.range(1))
    other = save(spark.range(1), get_shared_root(spark))
    cleanup_intermediates()
    assert not Path(intermediate.folder).exists() and Path(other.folder).exists()
