import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platewise.llm.bundles import BUNDLE_BYTES_CONF

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row id hash text_hash size block shard part bundle bucket digest node tile ticket weight epoch document found "
    "n_tokens held_out score kept rank component_id n_links is_target is_focus ids start scope item_id"
).split()


@pytest.fixture
def table_of(spark, tmp_path_factory):
    """Build a DataFrame from tuples, backed by three Parquet files. Adds columns that collide with internal names."""

    def create_df(rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows],
            pa.schema(column_types.items()),
        )
        table_dir = tmp_path_factory.mktemp("table")
        for part in range(3):
            pq.write_table(
                table.take(pa.array(range(part, len(table), 3), pa.int64())),
                table_dir / f"{part}.parquet",
            )
        extra_columns = {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in column_types
        }
        return spark.read.parquet(str(table_dir)).withColumns(extra_columns)

    return create_df


@pytest.fixture
def docs_of(table_of):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return lambda rows: table_of(
        rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


@pytest.fixture
def small_bundles(settings):
    """Reduce the bundle size so that small inputs span many bundles and buckets."""
    settings({BUNDLE_BYTES_CONF: "12000"})
