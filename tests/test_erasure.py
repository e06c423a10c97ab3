"""Erasing a card: what is removed, what stays, and which files are touched."""

from __future__ import annotations

import pytest

from debitflow.plans import erasure as E
from debitflow.schemas import TABLES
from debitflow.sinks.rewrite import listed_files, read_files, replaced_files, without_rows
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(E.card_data_erasure(spark, data_dir), E.CARD_DATA_ERASURE_SQL, data_dir)


@pytest.mark.parametrize("partitioned", [False, True])
def test_only_files_with_the_card_are_rewritten(spark, sf001, scratch, partitioned):
    rows = spark.read.parquet(f"{sf001}/card_statuses.parquet")
    schema, source = TABLES["card_statuses"], f"{scratch}/data/card_statuses.parquet"
    # The card's rows lie together, apart from one that has its hash alone.
    card = rows.where("card_num is not null").groupBy("card_num").count().orderBy("count", "card_num").first()["card_num"]
    stored = rows.repartitionByRange(6, "card_num")
    (stored.write.partitionBy("file_date") if partitioned else stored.write).parquet(source)
    for name in E.DATASETS:
        if name != "card_statuses":
            spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/data/{name}.parquet")
    report = {r.dataset: r for r in E.card_data_erasure(spark, f"{scratch}/data", card, f"{scratch}/run").collect()}
    gone = E.belongs_to(card, schema.fieldNames())
    assert report["card_statuses"].rows_erased == rows.where(gone).count() > 0

    files, replaced = listed_files(spark, f"{scratch}/run/card_statuses"), replaced_files(spark, f"{scratch}/run/card_statuses")
    before = spark.read.parquet(source).inputFiles()
    assert len(files) >= len(before) > len(replaced) > 0
    cleaned, names = read_files(spark, files, schema), schema.fieldNames()
    assert cleaned.exceptAll(rows.where(~gone).select(names)).count() == 0
    assert cleaned.count() == rows.where(~gone).count()
    # Erasing again removes nothing and touches nothing.
    assert without_rows(spark, files, schema, gone, f"{scratch}/again") == files
