"""Exports that read back exactly.

* CSV/TSV: header per part file, fields quoted only when they hold the
  separator, a quote or a line break (inner quotes doubled), NULL as an empty
  unquoted field, nothing trimmed or backslash-escaped, decimals in plain
  notation with all their places.
* JSON lines: one object per row, NULL written as ``null``.
* GeoJSON and KML: every part file is a complete document.  Each feature or
  placemark is rendered JVM-side (``to_json``, ``concat``); a per-partition
  pandas step only adds the document envelope and separators.  Rows are
  sorted newest first (undated first) and numbered, so documents read back in
  file order.
* Darwin Core: a CSV core of eleven terms plus a ``meta.xml`` descriptor that
  lists the part files.

The row cap of the map exports is a feature (the newest ``limit`` rows);
``limit=None`` exports everything, sorted across partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import schemas
from sightline.session import scratch_path
from sightline.sources import fs
from sightline.sources import tables as tb

# Marks a quoted empty string while reading CSV back, so it is not taken for NULL.
_EMPTY_MARK = "\u0001"
DWC_TERMS = ("occurrenceID", "basisOfRecord", "eventDate", "decimalLatitude", "decimalLongitude",
             "coordinateUncertaintyInMeters", "scientificName", "taxonRank", "occurrenceStatus", "recordedBy",
             "occurrenceRemarks")
DWC_NS = "http://rs.tdwg.org/dwc/terms/"
KML_HEADER = ('<?xml version="1.0" encoding="UTF-8"?>\n<kml xmlns="http://www.opengis.net/kml/2.2">'
              "<Document><name>Sightings</name>")
KML_FOOTER = "</Document></kml>"
GEOJSON_HEADER = '{"type":"FeatureCollection","features":['
GEOJSON_FOOTER = "]}"


def _csv_writer(df: DataFrame, sep: str):
    return (df.write.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", '""'))


def export_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as CSV/TSV text files with a header in each part file."""
    plain = df.select(*[F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType)
                        else F.col(f.name) for f in df.schema.fields])
    _csv_writer(plain, sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by :func:`export_csv` back with ``schema``."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text_schema).option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("nullValue", "").option("emptyValue", _EMPTY_MARK)
           .option("mode", "FAILFAST").csv(path))
    cols = []
    for f in schema.fields:
        c = F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def export_csv_job(spark: SparkSession, path: str, sep: str = ",", out: str | None = None) -> DataFrame:
    """Export the sightings table as CSV and return it read back."""
    out = out or scratch_path(spark, "export-csv")
    sightings = tb.sightings(spark, path)
    export_csv(sightings, out, sep)
    return read_csv(spark, out, schemas.nullable(schemas.SIGHTINGS), sep)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines, keeping NULL fields."""
    df.write.option("ignoreNullFields", False).json(path)


def export_json_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Export the sightings table as JSON lines and return it read back."""
    out = out or scratch_path(spark, "export-json")
    export_json(tb.sightings(spark, path), out)
    return spark.read.schema(schemas.nullable(schemas.SIGHTINGS)).json(out)


def newest_located(sightings: DataFrame, limit: int | None) -> DataFrame:
    """Located rows, newest first (undated first), then by uuid; the first ``limit``.

    Adds ``_seq``, the row's position, increasing with partition and within it."""
    located = sightings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # Re-issued uuids can tie on date and uuid; the remaining columns make the order total.
    order = [F.col("observed_on").desc_nulls_first(), F.col("sighting_uuid").asc()] + \
        [F.col(c).asc_nulls_last() for c in ("taxon_id", "quality_grade", "observer_id", "latitude", "longitude",
                                             "positional_accuracy", "anomaly_score")]
    ordered = located.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(int(limit))
    return ordered.withColumn("_seq", F.monotonically_increasing_id())


def _envelope(header: str, footer: str, sep: str):
    """Per partition: header, the rendered items joined by ``sep``, footer."""
    def run(batches):
        first = True
        for pdf in batches:
            if pdf.empty:
                continue
            items = pdf["item"].tolist()
            lines = []
            for item in items:
                if first:
                    lines.append(header)
                    lines.append(item)
                    first = False
                else:
                    lines.append(sep + item)
            yield pd.DataFrame({"value": lines})
        if not first:
            yield pd.DataFrame({"value": [footer]})
    return run


def _write_documents(items: DataFrame, path: str, header: str, footer: str, sep: str) -> None:
    """Write one complete document per partition (items keep their partition order)."""
    spark = items.sparkSession
    if items.isEmpty():
        spark.createDataFrame([(header + footer,)], "value string").coalesce(1).write.text(path)
        return
    items.select("item").mapInPandas(_envelope(header, footer, sep), "value string").write.text(path)


def export_geojson(sightings: DataFrame, path: str, limit: int | None = 10000) -> None:
    """The newest located sightings as GeoJSON FeatureCollections (one per part file)."""
    rows = newest_located(sightings, limit)
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("_seq").alias("id"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("longitude").cast("double"), F.col("latitude").cast("double")).alias("coordinates"))
        .alias("geometry"),
        F.struct("sighting_uuid", "taxon_id", "quality_grade",
                 F.date_format("observed_on", "yyyy-MM-dd").alias("observed_on")).alias("properties")),
        {"ignoreNullFields": "false"})
    _write_documents(rows.select(feature.alias("item")), path, GEOJSON_HEADER, GEOJSON_FOOTER, ",\n")


_FEATURE_SCHEMA = ("struct<type:string,id:bigint,geometry:struct<type:string,coordinates:array<double>>,"
                   "properties:struct<sighting_uuid:string,taxon_id:bigint,quality_grade:string,observed_on:date>>")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of exported GeoJSON files, in file order."""
    lines = spark.read.text(path).select(F.regexp_replace("value", "^,", "").alias("v")) \
        .where(F.col("v").startswith('{"type":"Feature"'))
    f = lines.select(F.from_json("v", _FEATURE_SCHEMA).alias("f"))
    return f.orderBy("f.id").select(
        F.col("f.properties.sighting_uuid").alias("sighting_uuid"), F.col("f.properties.taxon_id").alias("taxon_id"),
        F.col("f.properties.quality_grade").alias("quality_grade"), F.col("f.properties.observed_on").alias("observed_on"),
        F.col("f.geometry.coordinates")[0].alias("lon"), F.col("f.geometry.coordinates")[1].alias("lat"))


def export_geojson_job(spark: SparkSession, path: str, limit: int | None = 10000, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "export-geojson")
    export_geojson(tb.sightings(spark, path), out, limit)
    return read_geojson(spark, out)


XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}


def xml_escape(col) -> F.Column:
    """'&', '<', '>' and line breaks as entities, '&' first, so a placemark stays on one line."""
    for plain, entity in XML_ENTITIES.items():
        col = F.replace(col, F.lit(plain), F.lit(entity))
    return col


def xml_unescape(col) -> F.Column:
    for plain, entity in reversed(XML_ENTITIES.items()):
        col = F.replace(col, F.lit(entity), F.lit(plain))
    return col


def export_kml(sightings: DataFrame, taxa: DataFrame, path: str, limit: int | None = 10000) -> None:
    """The newest located sightings as KML placemarks named by taxon (one document per part file)."""
    rows = newest_located(sightings, limit)
    # Names are joined after the cap, so only the exported rows meet the taxonomy;
    # the sort repeats on the small result to keep file order.
    named = rows.join(taxa.select("taxon_id", "name"), "taxon_id", "left").orderBy("_seq")
    name = xml_escape(F.coalesce(F.col("name"), F.lit("Unknown")))
    desc = F.concat(F.lit("UUID: "), xml_escape(F.col("sighting_uuid")), F.lit(", Quality: "),
                    xml_escape(F.coalesce(F.col("quality_grade"), F.lit(""))), F.lit(", Date: "),
                    F.coalesce(F.date_format("observed_on", "yyyy-MM-dd"), F.lit("")))
    coords = F.concat(F.col("longitude").cast("string"), F.lit(","), F.col("latitude").cast("string"))
    item = F.concat(F.lit('<Placemark id="p'), F.col("_seq").cast("string"), F.lit('"><name>'), name,
                    F.lit("</name><description>"), desc, F.lit("</description><Point><coordinates>"), coords,
                    F.lit("</coordinates></Point></Placemark>"))
    _write_documents(named.select(item.alias("item")), path, KML_HEADER, KML_FOOTER, "\n")


def read_kml(spark: SparkSession, path: str) -> DataFrame:
    """Placemarks of exported KML files, unescaped, in file order."""
    lines = spark.read.text(path).where(F.col("value").startswith("<Placemark"))
    pat = r'<Placemark id="p(\d+)"><name>(.*?)</name><description>(.*?)</description><Point><coordinates>(.*?)</coordinates>'
    return lines.select(F.regexp_extract("value", pat, 1).cast("bigint").alias("seq"),
                        xml_unescape(F.regexp_extract("value", pat, 2)).alias("name"),
                        xml_unescape(F.regexp_extract("value", pat, 3)).alias("description"),
                        F.regexp_extract("value", pat, 4).alias("coordinates")).orderBy("seq").drop("seq")


def export_kml_job(spark: SparkSession, path: str, limit: int | None = 10000, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "export-kml")
    export_kml(tb.sightings(spark, path), tb.taxa(spark, path), out, limit)
    return read_kml(spark, out)


def dwc_occurrences(sightings: DataFrame, taxa: DataFrame, observers: DataFrame, limit: int | None = 100000) -> DataFrame:
    """The Darwin Core occurrence core: eleven terms, unmatched taxa and observers kept."""
    s = sightings.limit(int(limit)) if limit is not None else sightings
    joined = s.join(taxa.select("taxon_id", "name", "rank"), "taxon_id", "left") \
        .join(observers.select("observer_id", "login"), "observer_id", "left")
    return joined.select(
        F.col("sighting_uuid").alias("occurrenceID"), F.lit("HumanObservation").alias("basisOfRecord"),
        F.col("observed_on").alias("eventDate"), F.col("latitude").alias("decimalLatitude"),
        F.col("longitude").alias("decimalLongitude"), F.col("positional_accuracy").alias("coordinateUncertaintyInMeters"),
        F.col("name").alias("scientificName"), F.col("rank").alias("taxonRank"),
        F.lit("present").alias("occurrenceStatus"), F.col("login").alias("recordedBy"),
        F.col("quality_grade").alias("occurrenceRemarks"))


DWC_SCHEMA = T.StructType([
    T.StructField("occurrenceID", T.StringType()), T.StructField("basisOfRecord", T.StringType()),
    T.StructField("eventDate", T.DateType()), T.StructField("decimalLatitude", T.DecimalType(15, 10)),
    T.StructField("decimalLongitude", T.DecimalType(15, 10)),
    T.StructField("coordinateUncertaintyInMeters", T.IntegerType()), T.StructField("scientificName", T.StringType()),
    T.StructField("taxonRank", T.StringType()), T.StructField("occurrenceStatus", T.StringType()),
    T.StructField("recordedBy", T.StringType()), T.StructField("occurrenceRemarks", T.StringType()),
])


def dwc_descriptor(core_files: list[str]) -> str:
    """meta.xml for a core of CSV files with a header line each."""
    files = "".join(f"<location>{f}</location>" for f in core_files)
    fields = "".join(f'<field index="{i}" term="{DWC_NS}{t}"/>' for i, t in enumerate(DWC_TERMS))
    return ('<?xml version="1.0" encoding="UTF-8"?>\n'
            '<archive xmlns="http://rs.tdwg.org/dwc/text/" metadata="">'
            '<core encoding="UTF-8" fieldsTerminatedBy="," linesTerminatedBy="\\n" fieldsEnclosedBy="&quot;" '
            f'ignoreHeaderLines="1" rowType="{DWC_NS}Occurrence"><files>{files}</files><id index="0"/>{fields}'
            "</core></archive>\n")


def export_dwca(sightings: DataFrame, taxa: DataFrame, observers: DataFrame, path: str,
                limit: int | None = 100000) -> list[str]:
    """Write an unzipped Darwin Core archive: ``occurrence/`` part files and ``meta.xml``."""
    spark = sightings.sparkSession
    core = f"{path.rstrip('/')}/occurrence"
    export_csv(dwc_occurrences(sightings, taxa, observers, limit), core)
    parts = [p.rsplit("/", 1)[-1] for p in fs.list_files(spark, core, ".csv")]
    rel = [f"occurrence/{p}" for p in parts]
    fs.create_exclusive(spark, f"{path.rstrip('/')}/meta.xml", dwc_descriptor(rel))
    return rel


def export_dwca_job(spark: SparkSession, path: str, limit: int | None = 100000, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "export-dwca")
    export_dwca(tb.sightings(spark, path), tb.taxa(spark, path), tb.observers(spark, path), out, limit)
    return read_csv(spark, f"{out}/occurrence", DWC_SCHEMA)


# What the exports read back as, stated in SQL over the stored tables.
EXPORT_TABLE_SQL = "SELECT * FROM sightings"
_NEWEST_ORDER = """ORDER BY s.observed_on DESC NULLS FIRST, s.sighting_uuid, s.taxon_id NULLS LAST, s.quality_grade NULLS LAST,
  s.observer_id NULLS LAST, s.latitude, s.longitude, s.positional_accuracy NULLS LAST, s.anomaly_score NULLS LAST"""
EXPORT_GEOJSON_SQL = """SELECT s.sighting_uuid, s.taxon_id, s.quality_grade, s.observed_on, CAST(s.longitude AS DOUBLE) AS lon,
  CAST(s.latitude AS DOUBLE) AS lat FROM sightings s WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
""" + _NEWEST_ORDER + " LIMIT {limit}"
EXPORT_KML_SQL = """SELECT coalesce(t.name, 'Unknown') AS name,
  'UUID: ' || s.sighting_uuid || ', Quality: ' || coalesce(s.quality_grade, '') || ', Date: ' || coalesce(strftime(s.observed_on, '%Y-%m-%d'), '') AS description,
  CAST(s.longitude AS VARCHAR) || ',' || CAST(s.latitude AS VARCHAR) AS coordinates
FROM sightings s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
""" + _NEWEST_ORDER + " LIMIT {limit}"
EXPORT_DWCA_ALL_SQL = """SELECT s.sighting_uuid AS occurrenceID, 'HumanObservation' AS basisOfRecord, s.observed_on AS eventDate,
  s.latitude AS decimalLatitude, s.longitude AS decimalLongitude, s.positional_accuracy AS coordinateUncertaintyInMeters,
  t.name AS scientificName, t.rank AS taxonRank, 'present' AS occurrenceStatus, o.login AS recordedBy,
  s.quality_grade AS occurrenceRemarks
FROM sightings s LEFT JOIN taxa t ON t.taxon_id = s.taxon_id LEFT JOIN observers o ON o.observer_id = s.observer_id"""
