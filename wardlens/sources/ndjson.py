"""Read and write NDJSON bulk exports of FHIR resources, partitioned by sender.

The layout is ``<export>/sender=<URL-encoded name>/<any files>``, with one payload per line. A byte
order mark (BOM) at the start of a line comes from the file itself or from concatenated files, and
is not part of the payload.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.streams import create_file_stream_reader

_BYTE_ORDER_MARK = "\ufeff"


def write_export(messages: DataFrame, path: str) -> None:
    """Deduplicate messages and write their payloads to a new export, one per line.

    Null, blank and multiline payloads are skipped. A payload that starts with a BOM is prefixed
    with a space, so that its BOM isn't mistaken for the file's. Every task writes to every sender
    partition, so a large sender does not cause write skew.
    """
    payload = F.col("payload")
    is_valid_line = (
        (F.trim(payload) != "") & ~payload.contains("\n") & ~payload.contains("\r")
    )
    bom_escaped = F.when(
        payload.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), payload)
    )
    (
        messages.filter(is_valid_line)
        .select("message_id", "source_system", "payload")
        .distinct()
        .select(
            bom_escaped.otherwise(payload),
            F.url_encode("source_system").alias("sender"),
        )
        .write.partitionBy("sender")
        .text(path)
    )


def stream_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as a stream of ``source_system``, ``source_file`` and ``payload`` rows."""
    lines = (
        create_file_stream_reader(spark)
        .schema("value string, sender string")
        .text(path)
    )
    sender = F.coalesce(F.try_url_decode("sender"), "sender", F.lit(""))
    return lines.select(
        sender.alias("source_system"),
        F.col("_metadata.file_path").alias("source_file"),
        F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("payload"),
    )
