"""How streams cut their input and their state, and what a restart takes over from them."""

from lastmile.schema import GEO_SCHEMA, SHIPMENT_SCHEMA, TASK_SCHEMA
from lastmile.streaming import jobs


def land(spark, folder, schema, rows, files=1):
    """Append rows, given as dicts of some columns, to a landing folder."""
    data = [tuple(row.get(name) for name in schema.names) for row in rows]
    spark.createDataFrame(data, schema).repartition(files).write.mode("append").parquet(str(folder))


def task(tracking_id, number):
    return {
        "tracking_id": tracking_id, "tasklist_id": number, "task_date_key": 20261101, "seller_type": "MARKET", "payment_type": "COD",
        "tasklist_type": "runsheet", "attempt_type": "customer", "attempt_no": 1, "facility_type": "hub",
    }


def shipment(tracking_id, geo_key):
    return {
        "tracking_id": tracking_id, "geo_key": geo_key, "seller_type": "MARKET", "payment_type": "COD", "shipment_type": "forward",
        "created_date_key": 20261101, "origin_date_key": 20261101,
    }


def test_small_files_share_a_batch_and_small_states_a_part(spark, tmp_path):
    city_map = spark.createDataFrame([("A", "X")], "tracking_id string, destination_city string")
    land(spark, tmp_path / "tasks", TASK_SCHEMA, [task("A", n) for n in range(40)], files=12)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        out = jobs.maintain_attempt_counts(spark, str(tmp_path / "tasks"), city_map, str(tmp_path / "work"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [row.total_attempts for row in jobs.read_family_output(spark, out, "attempts").collect()] == [40]
    checkpoint = tmp_path / "work" / "checkpoint"
    batches = [path.name for path in (checkpoint / "commits").iterdir() if path.name.isdigit()]
    parts = [path.name for path in (checkpoint / "state" / "0").iterdir() if path.name.isdigit()]
    assert batches == ["0"]
    assert len(parts) <= max(jobs.LEAST_PARTS, spark.sparkContext.defaultParallelism)


def test_a_consignment_stays_dealt_after_a_restart(spark, tmp_path):
    geo = spark.createDataFrame([(1, "1", "X", "X", "S"), (2, "2", "Y", "Y", "S")], GEO_SCHEMA)
    ships, tasks, work = str(tmp_path / "ships"), str(tmp_path / "tasks"), str(tmp_path / "work")
    land(spark, ships, SHIPMENT_SCHEMA, [shipment("A", 1), shipment("C", 2)])
    land(spark, tasks, TASK_SCHEMA, [task("A", n) for n in range(20)])
    jobs.maintain_mart(spark, ships, tasks, geo, work)
    # Among many other tasks A is no longer frequent, and only now does it reach its second city.
    land(spark, ships, SHIPMENT_SCHEMA, [shipment("A", 2)])
    land(spark, tasks, TASK_SCHEMA, [task(f"B{n}", n) for n in range(30_000)])
    out = jobs.maintain_mart(spark, ships, tasks, geo, work)
    got = {row.destination_city: (row.PHin, row.total_attempts) for row in jobs.read_mart_output(spark, out).collect()}
    assert got == {"X": (1, 20), "Y": (2, 20)}
