"""The Markdown summary report as a DataFrame of lines.

Each summary is a small aggregate (one row per status, channel, month ...);
its rows are formatted into Markdown table rows by Spark expressions and
numbered in the summary's own order.  NULL prints as an empty cell, money
in fixed point with two decimals, and pipes in text are escaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

REPORT_TITLE = "# Retail Analysis Summary"


def _cell(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        text = F.when(c.isNotNull(), F.format_string("%.2f", c))
    else:
        text = F.regexp_replace(c.cast("string"), r"\|", r"\\|")
    return F.coalesce(text, F.lit(""))


def markdown_table(df: DataFrame, order: Sequence[Column], section_no: int, title: str) -> DataFrame:
    """Lines (section_no, line_no, line) of one titled Markdown table in `order`.

    `df` is a small aggregate; its rows are numbered by one ordered window.
    """
    header = "| " + " | ".join(df.columns) + " |"
    separator = "| " + " | ".join("---" for _ in df.columns) + " |"
    body = df.select(
        F.row_number().over(Window.orderBy(*order)).alias("_n"),
        F.concat(F.lit("| "), F.concat_ws(" | ", *[_cell(df, c) for c in df.columns]), F.lit(" |")).alias("line"),
    )
    fixed = df.sparkSession.createDataFrame(
        [(-3, ""), (-2, f"## {title}"), (-1, header), (0, separator)], "_n int, line string"
    )
    return fixed.unionByName(body.select(F.col("_n").cast("int"), "line")).select(
        F.lit(section_no).alias("section_no"), F.col("_n").alias("line_no"), "line"
    )


def render_report(sections: Sequence[tuple[str, DataFrame, Sequence[Column]]]) -> DataFrame:
    """The whole report: title, then each (title, table, order) section; columns (line_no, line)."""
    spark = sections[0][1].sparkSession
    parts = spark.createDataFrame([(0, 0, REPORT_TITLE)], "section_no int, line_no int, line string")
    for i, (title, df, order) in enumerate(sections, start=1):
        parts = parts.unionByName(markdown_table(df, order, i, title))
    numbered = parts.select(
        F.row_number().over(Window.orderBy("section_no", "line_no")).alias("line_no"), "line"
    )
    return numbered


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines, in order, as one plain UTF-8 file, replacing an earlier one.

    The report holds small summaries, so its lines pass through the driver.
    """
    text = "".join(f"{r.line}\n" for r in lines.orderBy("line_no").toLocalIterator())
    jvm = lines.sparkSession._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(lines.sparkSession._jsparkSession.sessionState().newHadoopConf()).create(target, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The data rows of a written report: table_no and row_no from 1, and cells as text.

    The report is one small file, read as a whole to keep the order of its lines.
    """
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", "\n")).alias("at", "line"))
    so_far = Window.orderBy("at")
    tables = lines.withColumn("table_no", F.count_if(F.col("line").startswith("## ")).over(so_far).cast("int"))
    # Column names and separator are the first two lines of a table.
    row_no = (F.row_number().over(Window.partitionBy("table_no").orderBy("at")) - 2).cast("int")
    inner = F.expr("substring(line, 3, length(line) - 4)")
    cells = F.transform(F.split(inner, r" \| ", -1), lambda c: F.replace(c, F.lit("\\|"), F.lit("|")))
    return tables.where(F.col("line").startswith("| ")).select("table_no", row_no.alias("row_no"), cells.alias("cells")) \
        .where("row_no > 0")
