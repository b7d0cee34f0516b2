"""Replay a stored table through a streaming job to bootstrap its state or test checkpoint recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.files import FileSystem
from panelworks.streaming.base import StreamJob
from panelworks.workspace import save

_ROWS_PER_STATE_PARTITION = 5_000_000


def replay(df: DataFrame, job: StreamJob, num_deliveries: int = 3) -> DataFrame:
    """Stream all rows of ``df`` through a new ``job`` in their stored order, and return the job's result.

    The rows are split into ``num_deliveries`` chunks. The query is stopped midway, and a new one resumes
    from the checkpoint.
    """
    spark = df.sparkSession
    landing_path = f"{job.folder}/landing"
    fs = FileSystem(spark, landing_path)
    if fs.exists(landing_path):
        raise FileExistsError(
            f"{job.folder} has been fed before; a second replay would count its rows twice"
        )
    fs.make_folder(landing_path)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_path)
    )
    midpoint = (num_deliveries + 1) // 2

    with save(
        _assign_deliveries(df, num_deliveries), job.folder, partition_by="delivery"
    ) as staged:
        # Each state partition writes files in every batch, so scale the partition count with the data volume.
        state_partitions = max(
            spark.sparkContext.defaultParallelism,
            staged.rows // _ROWS_PER_STATE_PARTITION,
        )

        def move_to_landing(delivery_id: int) -> None:
            source = f"{staged.folder}/delivery={delivery_id}"
            destination = f"{landing_path}/{delivery_id}"
            if fs.exists(source):
                fs.move(source, destination)
            else:
                df.filter("false").write.parquet(destination)

        for delivery_ids in (range(midpoint), range(midpoint, num_deliveries)):
            query = job.start(stream_df, state_partitions=state_partitions)
            try:
                for delivery_id in delivery_ids:
                    move_to_landing(delivery_id)
                    query.processAllAvailable()
            finally:
                query.stop()
    return job.result()


def _assign_deliveries(df: DataFrame, num_deliveries: int) -> DataFrame:
    indexed_df = df.withColumn("_place", F.monotonically_increasing_id())
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    with_bounds_df = indexed_df.withColumn(
        "_bounds", indexed_df.agg(F.percentile_approx("_place", quantiles)).scalar()
    )
    delivery_id = F.size(F.filter("_bounds", lambda bound: bound < F.col("_place")))
    return with_bounds_df.select(*df.columns, delivery_id.alias("delivery"))
