import os

import pytest

from keyloom.sources import seqfile, sorted_file


def test_sequence_file_round_trip_keeps_big_keys_and_nulls(spark, scratch):
    rows = [(1, "a"), (2**40, " é "), (7, None), (1, "a"), (-5, "x" * 300)]
    df = spark.createDataFrame(rows, "rec_key bigint, rec_value string")
    path = os.path.join(scratch, "seq")
    seqfile.write_sequence_file(df, "rec_key", "rec_value", path)
    back = seqfile.read_sequence_file(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    headers = {os.path.basename(folder): open(os.path.join(folder, f), "rb").read(100) for folder, _, files in os.walk(path)
               for f in files if f.startswith("part-") and "records-" in folder}
    # Every file names the types of its keys and values.
    assert {name: (b"LongWritable" in h, b"IntWritable" in h, b"io.Text" in h, b"NullWritable" in h) for name, h in headers.items()} == {
        "small": (False, True, True, False), "large": (True, False, True, False), "small-null": (False, True, False, True)}
    assert back.dtypes == [("rec_key", "bigint"), ("rec_value", "string")]
    with pytest.raises(FileExistsError):
        seqfile.write_sequence_file(df, "rec_key", "rec_value", path)
    seqfile.write_sequence_file(df.limit(2), "rec_key", "rec_value", path, overwrite=True)
    assert seqfile.read_sequence_file(spark, path).count() == 2


def test_no_records_at_all(spark, scratch):
    none = spark.createDataFrame([], "k bigint, v string")
    seqfile.write_sequence_file(none, "k", "v", scratch + "/none")
    assert seqfile.read_sequence_file(spark, scratch + "/none").count() == 0


def test_text_lengths_of_one_to_three_bytes(spark, scratch):
    rows = [(n, "é" * (n // 2)) for n in (0, 126, 128, 254, 256, 65_536, 200_000)]
    path = os.path.join(scratch, "seq")
    seqfile.write_sequence_file(spark.createDataFrame(rows, "k bigint, v string"), "k", "v", path)
    assert sorted(map(tuple, seqfile.read_sequence_file(spark, path).collect())) == rows


def test_sorted_file_order_index_and_range(spark, scratch):
    keys = [(k % 997) * 7 for k in range(3000)]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "rec_key bigint, rec_value string")
    path = os.path.join(scratch, "sorted")
    sorted_file.write_sorted(df, "rec_key", path)
    back = sorted_file.read_sorted(spark, path).orderBy("position").collect()
    assert [r.position for r in back] == list(range(1, 3001))
    assert [r.rec_key for r in back] == sorted(keys)
    assert spark.read.parquet(path + "/index").count() == -(-3000 // 128)
    got = sorted(r.rec_key for r in sorted_file.lookup_range(spark, path, "rec_key", 100, 700).collect())
    assert got == sorted(k for k in keys if 100 <= k <= 700)
