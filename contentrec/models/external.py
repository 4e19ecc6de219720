"""Batch inference on text with a pretrained model from any library, such as a part-of-speech tagger or a parser."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Maps a batch of texts to one prediction per text.
TextModel = Callable[[list[str]], Sequence]


def apply_model(
    text: Column, load_model: Callable[[], TextModel], result_type: str
) -> Column:
    """Return the model's prediction for each text as the given SQL type, treating nulls as empty strings.

    ``load_model`` runs on the executors, once per task, so the model is never serialised and can be loaded
    from files distributed with ``--files``. No shuffle is required.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            yield pa.array(model(texts.fill_null("").to_pylist()), arrow_type)

    return predict(text)
