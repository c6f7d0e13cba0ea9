"""Serial device logs and converted wide CSVs turned into long readings.

A serial log is one device capture: ordered text lines mixing samples with
terminal noise. Samples carry no time; the i-th accepted line of a file is
timed by its position, ending one interval before the capture moment.
Landed lines sit in a table ``(file_id, line_no, raw)``; a file delivered
twice repeats identical rows, which count once.

Line ordinals are computed per file in blocks of line numbers, so a very
long capture is numbered by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import (
    decode_utf8_dropping_invalid,
    derived_temperature as temperature_expr,
    parse_decimal_text,
    seeded_jitter,
    strip_ws,
)
from sensorlake.functions.ordering import positions
from sensorlake.functions.time import floor_second, parse_wall_clock, seconds_interval

# Header of a serial capture, compared after removing leading '#' and case.
HEADER = "contador,fosforo,potassio,ph,umidade,bomba"
BANNER_PREFIX = "Terminal on "

# Sample grammar: counter, flag, flag, decimal, decimal, flag; ASCII digits,
# optional spaces or tabs around each field.
_F = r"[ \t]*"
_DEC = r"([0-9]+(?:\.[0-9]+)?)"
SAMPLE_PATTERN = rf"^{_F}([0-9]+){_F},{_F}([01]){_F},{_F}([01]){_F},{_F}{_DEC}{_F},{_F}{_DEC}{_F},{_F}([01]){_F}$"

DEFAULT_INTERVAL_SEC = 120
LINE_BLOCK = 1 << 16


def serial_log_scan(log_lines: DataFrame) -> DataFrame:
    """One row per distinct (file_id, line_no) with the cleaned text.

    Bytes are decoded as UTF-8 with undecodable sequences removed, then
    white space is stripped at both ends; empty lines stay as ''.
    """
    distinct = log_lines.dropDuplicates(["file_id", "line_no"])
    return distinct.select("file_id", "line_no", strip_ws(decode_utf8_dropping_invalid("raw")).alias("text"))


def is_noise(text: str | Column = "text") -> Column:
    """Blank lines, terminal banners and headers (any case, any leading '#')."""
    t = F.col(text) if isinstance(text, str) else text
    header_body = strip_ws(F.ltrim(t, F.lit("#")))
    return (t == F.lit("")) | t.startswith(BANNER_PREFIX) | (F.lower(header_body) == F.lit(HEADER))


def serial_noise_filter(lines: DataFrame) -> DataFrame:
    """Drop noise lines; every other line, junk included, stays unchanged."""
    return lines.where(~is_noise("text"))


def serial_parse(lines: DataFrame) -> DataFrame:
    """Lines matching the six-field grammar, typed; the rest give no row.

    One regular-expression match validates a line; its fields are then
    split at the commas, which costs far less than extracting each group.
    """
    t = F.col("text")
    fields = F.split(strip_ws(t), r"[ \t]*,[ \t]*")

    def field(i: int) -> Column:
        return F.get(fields, i)

    return lines.where(t.rlike(SAMPLE_PATTERN)).select(
        "file_id",
        "line_no",
        field(0).try_cast("bigint").alias("counter"),
        field(1).cast("int").alias("phosphorus"),
        field(2).cast("int").alias("potassium"),
        field(3).cast("double").alias("ph"),
        field(4).cast("double").alias("humidity"),
        field(5).cast("int").alias("pump"),
    )


def parsed_serial_lines(log_lines: DataFrame) -> DataFrame:
    """Scan, filter and parse in one pass: the accepted samples of every file."""
    return serial_parse(serial_noise_filter(serial_log_scan(log_lines)))


def serial_timestamps(parsed: DataFrame, log_files: DataFrame, start_now: bool = False) -> DataFrame:
    """Give each accepted sample its ordinal and time from its position.

    Per file the n accepted lines get sample_no 0..n-1 by line_no; rejected
    lines leave no gap and counters are ignored. With interval = the file's
    interval_sec (120 when NULL): ts = captured_at - n*interval +
    sample_no*interval, or captured_at + sample_no*interval with
    ``start_now``; cut to whole seconds. Lines of files absent from
    ``log_files`` get no time.
    """
    files = log_files.select(
        "file_id", "captured_at", F.coalesce(F.col("interval_sec"), F.lit(DEFAULT_INTERVAL_SEC)).alias("interval")
    )
    with_files = parsed.join(files, "file_id")
    numbered = positions(
        with_files,
        [F.col("line_no")],
        F.floor(F.col("line_no") / F.lit(LINE_BLOCK)),
        ["file_id"],
        name="_p",
        total_name="_n",
    ).withColumn("sample_no", F.col("_p") - F.lit(1))
    steps = F.col("sample_no") if start_now else F.col("sample_no") - F.col("_n")
    offset = seconds_interval((steps * F.col("interval")).cast("decimal(18,6)"))
    return numbered.withColumn("ts", floor_second(F.col("captured_at") + offset)).drop("_p", "_n", "captured_at", "interval")


def derived_temperature(parsed: DataFrame) -> DataFrame:
    """The synthetic temperature channel of every accepted sample, without noise."""
    return parsed.select("file_id", "line_no", temperature_expr("ph", "humidity").alias("temperature"))


def derived_temperature_jitter(parsed: DataFrame, seed: int = 42) -> DataFrame:
    """The temperature channel with a jitter in [-1, 1.5] drawn from (seed, file_id, line_no).

    The same line always gets the same value for one seed, however the
    input is split.
    """
    jitter = seeded_jitter(seed, "file_id", "line_no")
    return parsed.select("file_id", "line_no", temperature_expr("ph", "humidity", jitter).alias("temperature"))


def serial_samples(log_lines: DataFrame, log_files: DataFrame, start_now: bool = False) -> DataFrame:
    """Accepted samples of serial-format files with sample_no, ts, temperature and humidity."""
    serial_files = log_files.where(F.col("format") == F.lit("serial"))
    lines = log_lines.join(serial_files.select("file_id"), "file_id", "left_semi")
    parsed = parsed_serial_lines(lines)
    timed = serial_timestamps(parsed, serial_files, start_now)
    return timed.withColumn("temperature", temperature_expr("ph", "humidity"))


def wide_csv_rows(samples: DataFrame) -> DataFrame:
    """Samples formatted as wide CSV text: ts, temperature and humidity with two decimals."""
    return samples.select(
        "file_id",
        "sample_no",
        floor_second("ts").cast("string").alias("ts"),
        F.format_string("%.2f", "temperature").alias("temperature"),
        F.format_string("%.2f", "humidity").alias("humidity"),
    )


def serial_readings(samples: DataFrame, log_files: DataFrame) -> DataFrame:
    """Two long readings per sample: the temperature sensor, then the aux sensor."""
    channels = samples.join(log_files.select("file_id", "temp_sensor_id", "aux_sensor_id"), "file_id")
    both = channels.select(
        "file_id",
        "sample_no",
        "ts",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("channel"), F.col("temp_sensor_id").alias("sensor_id"), F.col("temperature").alias("value")),
                F.struct(F.lit(1).alias("channel"), F.col("aux_sensor_id").alias("sensor_id"), F.col("humidity").alias("value")),
            )
        ).alias("r"),
    )
    return both.select("file_id", "sample_no", "r.channel", "r.sensor_id", "ts", "r.value")


def input_summary(log_lines: DataFrame, log_files: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """Per serial file: distinct lines, accepted samples, and whether none was accepted.

    Files without any line still get a row. Line counts need only the
    (file_id, line_no) columns; pass the already parsed ``samples`` (one row
    per accepted line) to avoid decoding the lines a second time.
    """
    serial_files = log_files.where(F.col("format") == F.lit("serial")).select("file_id")
    lines = log_lines.join(serial_files, "file_id", "left_semi")
    n_lines = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("n_lines"))
    accepted = samples if samples is not None else parsed_serial_lines(lines)
    n_accepted = accepted.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_accepted"))
    return (
        serial_files.join(n_lines, "file_id", "left")
        .join(n_accepted, "file_id", "left")
        .select(
            "file_id",
            F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
            F.coalesce("n_accepted", F.lit(0)).alias("n_accepted"),
        )
        .withColumn("is_empty", F.col("n_accepted") == F.lit(0))
    )


def wide_samples_coerce(wide_samples: DataFrame) -> DataFrame:
    """Distinct wide rows with typed ts and numbers; unparsable numbers become NULL."""
    distinct = wide_samples.dropDuplicates(["file_id", "row_no"])
    return distinct.select(
        "file_id",
        "row_no",
        parse_wall_clock("ts").alias("ts"),
        parse_decimal_text("temperature").alias("temperature"),
        parse_decimal_text("humidity").alias("humidity"),
    )


def wide_unpivot(typed: DataFrame, log_files: DataFrame) -> DataFrame:
    """Two long rows per typed wide sample: temperature and humidity channels."""
    joined = typed.join(log_files.select("file_id", "temp_sensor_id", "aux_sensor_id"), "file_id")
    return joined.select(
        "file_id",
        "row_no",
        F.explode(
            F.array(
                F.struct(F.lit("temperature").alias("channel"), F.col("temp_sensor_id").alias("sensor_id"), F.col("temperature").alias("value")),
                F.struct(F.lit("humidity").alias("channel"), F.col("aux_sensor_id").alias("sensor_id"), F.col("humidity").alias("value")),
            )
        ).alias("r"),
        "ts",
    ).select("file_id", "row_no", "r.channel", "r.sensor_id", "ts", "r.value")


def wide_csv_cells(wide_samples: DataFrame, log_files: DataFrame) -> DataFrame:
    """Every number cell of wide-format files: its sensor, ts, raw text and parsed value.

    value is NULL where the cell does not parse; such cells are the ones a
    load quarantines.
    """
    wide_files = log_files.where(F.col("format") == F.lit("wide")).select("file_id", "temp_sensor_id", "aux_sensor_id")
    rows = wide_samples.dropDuplicates(["file_id", "row_no"]).join(wide_files, "file_id")
    cells = rows.select(
        "file_id",
        "row_no",
        parse_wall_clock("ts").alias("ts"),
        F.explode(
            F.array(
                F.struct(F.lit("temperature").alias("channel"), F.col("temp_sensor_id").alias("sensor_id"), F.col("temperature").alias("raw")),
                F.struct(F.lit("humidity").alias("channel"), F.col("aux_sensor_id").alias("sensor_id"), F.col("humidity").alias("raw")),
            )
        ).alias("c"),
    )
    return cells.select("file_id", "row_no", "c.channel", "c.sensor_id", "ts", "c.raw", parse_decimal_text("c.raw").alias("value"))


_CLEAN_SQL = "replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), ',', '.')"
_NUMBER_SQL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"

# Distinct wide rows with typed ts and numbers.
WIDE_SAMPLES_COERCE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_id, row_no) * FROM wide_samples),
c AS (SELECT file_id, row_no, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts,
             {_CLEAN_SQL.format(c='temperature')} AS t, {_CLEAN_SQL.format(c='humidity')} AS h FROM d)
SELECT file_id, row_no, ts, {_NUMBER_SQL.format(c='t')} AS temperature, {_NUMBER_SQL.format(c='h')} AS humidity FROM c
"""

WIDE_UNPIVOT_SQL = f"""
WITH w AS ({WIDE_SAMPLES_COERCE_SQL})
SELECT w.file_id, w.row_no, 'temperature' AS channel, f.temp_sensor_id AS sensor_id, w.ts, w.temperature AS value
FROM w JOIN log_files f ON f.file_id = w.file_id
UNION ALL
SELECT w.file_id, w.row_no, 'humidity', f.aux_sensor_id, w.ts, w.humidity
FROM w JOIN log_files f ON f.file_id = w.file_id
"""

WIDE_CSV_LOAD_SQL = f"""
SELECT file_id, row_no, sensor_id, ts, value FROM ({WIDE_UNPIVOT_SQL})
WHERE value IS NOT NULL AND file_id IN (SELECT file_id FROM log_files WHERE format = 'wide')
"""
