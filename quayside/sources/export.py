"""Export table rows as feed files that a store can load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, to_csv, when

from quayside.filesystem import FileSystem
from quayside.functions.delimited import join_fields
from quayside.scratch import materialize
from quayside.session import map_concurrently
from quayside.sources.files import (
    DeliveredFile,
    format_file_pattern,
    row_index_in_task,
    read_files,
)
from quayside.spec import FeedSpec, Field


def export_files(
    df: DataFrame, spec: FeedSpec, root: str, batch_date: date, sender: str = "EXPORT"
) -> DataFrame:
    """Write ``df`` to the date directory under ``root``, one file per task, and return it with ``line_text`` added.

    Files are staged and read back for validation before being published, so consumers never see an invalid export.
    """
    export_df = materialize(
        df.withColumn(
            "line_text",
            join_fields(map(_format_csv_field, spec.fields), spec.delimiter),
        )
    )
    fs = FileSystem(df.sparkSession, root)
    date_str = f"{batch_date:%Y%m%d}"
    with fs.temporary_folder(f"{root}/_exporting") as staging_folder:
        staged_files = _write_staging_files(
            export_df, spec, f"{staging_folder}/{date_str}", batch_date
        )
        fs.make_folder(f"{root}/{date_str}")
        names = (
            format_file_pattern(spec, batch_date).replace("*", f"{sender}{i:05d}")
            for i in range(len(staged_files))
        )
        moves = [
            (f"{file.folder}/{file.name}", f"{root}/{date_str}/{name}")
            for file, name in zip(staged_files, names)
        ]
        map_concurrently(df.sparkSession, lambda move: fs.publish(*move), moves)
    return export_df


def _write_staging_files(
    export_df: DataFrame, spec: FeedSpec, folder: str, batch_date: date
) -> list[DeliveredFile]:
    """Write the lines with a header in each file, and verify that they all read back as well-formed records."""
    spark = export_df.sparkSession
    header = spec.delimiter.join(spec.columns).upper()
    lines_df = export_df.select(
        concat_ws("\n", when(row_index_in_task() == 0, header), "line_text")
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(folder, compression="none")

    part_files = sorted(FileSystem(spark, folder).matches(folder, "part-*").items())
    staged_files = [
        DeliveredFile(spec.name, batch_date, folder, name)
        for name, status in part_files
        if status.size
    ]
    expected = export_df.count()
    actual = (
        read_files(spark, [spec], staged_files)
        .records(spec)
        .filter("defect IS NULL")
        .count()
    )
    if actual != expected:
        raise RuntimeError(
            f"{spec.name}: {expected} rows were exported, but {actual} read back as well-formed records"
        )
    return staged_files


def _format_csv_field(field: Field) -> Column:
    value = col(field.name)
    if not field.format:
        return value.cast("string")
    # Use to_csv to format wall-clock times unchanged; date_format would apply a time zone conversion.
    options = {
        "dateFormat": field.format,
        "timestampNTZFormat": field.format,
        "sep": "\x01",
    }
    return to_csv(struct(value), options)
