"""Fold newly rated books into the model and its index between training runs."""

from pyspark.sql import SparkSession

from nextshelf.operators.interactions import filter_read
from nextshelf.operators.least_squares import (
    DEFAULT_REG,
    fold_in_books,
    append_book_vectors,
)
from nextshelf.operators.search.index import CellIndex, extend_index, load_index
from nextshelf.sources.models import load_model, load_vectors, save_model
from nextshelf.sources.scratch import ScratchTable
from nextshelf.sources.tables import LOG_COLUMNS, read_table, table_fingerprint
from nextshelf.sources.versions import VersionedOutput, resolve_data_path


def add_new_books(
    spark: SparkSession,
    feed_path: str,
    model_path: str,
    index_path: str,
    output_dir: str,
    reg: float = DEFAULT_REG,
) -> CellIndex:
    """Publish the model with the feed's new books to ``output_dir`` and extend its saved index.

    An index built from different vectors is rejected before anything is written. The model is saved
    first, so rerunning an interrupted job only completes the index, and any other rerun is a no-op.
    For the next batch, pass ``output_dir`` as ``model_path``, since the index now matches it.
    """
    inputs = {
        "feed": table_fingerprint(spark, feed_path),
        "model": table_fingerprint(spark, model_path),
        "reg": reg,
    }
    if not VersionedOutput(spark, output_dir).was_made_from(inputs):
        model = load_model(spark, model_path)
        load_index(spark, index_path, of=model.books)
        columns = ("event_id", *LOG_COLUMNS)
        events_df = (
            filter_read(read_table(spark, feed_path, columns))
            .select(*columns)
            .distinct()
        )
        new_books = ScratchTable(fold_in_books(model, events_df, reg).named("features"))
        if new_books.count or resolve_data_path(spark, output_dir) != resolve_data_path(
            spark, model_path
        ):
            save_model(
                append_book_vectors(model, new_books.rows), output_dir, inputs=inputs
            )
    return extend_index(load_vectors(spark, output_dir, "book"), index_path)
