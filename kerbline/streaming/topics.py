"""Topics of binary ``key``/``value`` records, backed by Kafka or a directory of Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from kerbline.sources.parquet import read_with_schema, stream_with_schema

RECORD_SCHEMA = "key binary, value binary"

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A topic whose ``address`` is a directory path or ``kafka://servers/topic`` (requires Spark's Kafka connector)."""

    address: str

    @property
    def is_kafka(self) -> bool:
        return self.address.startswith(_KAFKA_PREFIX)

    def kafka_options(self, reading: bool) -> dict[str, str]:
        servers, _, topic_name = self.address.removeprefix(_KAFKA_PREFIX).partition("/")
        if not servers or not topic_name:
            raise ValueError(
                f"{self.address} is not of the form {_KAFKA_PREFIX}servers/topic"
            )
        topic_options = (
            {"subscribe": topic_name, "startingOffsets": "earliest"}
            if reading
            else {"topic": topic_name}
        )
        return {"kafka.bootstrap.servers": servers, **topic_options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available records as a batch DataFrame."""
        if self.is_kafka:
            return spark.read.load(format="kafka", **self.kafka_options(reading=True))
        return read_with_schema(spark, self.address, RECORD_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the beginning of the topic."""
        if self.is_kafka:
            return spark.readStream.load(
                format="kafka", **self.kafka_options(reading=True)
            )
        return stream_with_schema(spark, self.address, RECORD_SCHEMA)

    def append(self, records: DataFrame) -> None:
        sink_format, options = self._sink
        _cast_to_binary(records).write.save(
            format=sink_format, mode="append", **options
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an append-mode writer. Parquet is exactly-once; Kafka may get the last batch again after a failure."""
        sink_format, options = self._sink
        return (
            _cast_to_binary(records).writeStream.format(sink_format).options(**options)
        )

    @property
    def _sink(self) -> tuple[str, dict[str, str]]:
        return (
            ("kafka", self.kafka_options(reading=False))
            if self.is_kafka
            else ("parquet", {"path": self.address})
        )


def _cast_to_binary(records: DataFrame) -> DataFrame:
    return records.selectExpr("binary(key) AS key", "binary(value) AS value")
