"""The fill-in-the-middle transformation (Bavarian and others, 2022), on texts stored as seekable frames.

A corpus is framed once, and can then be cut anew for every epoch. Choosing a text's two cuts opens at most two of
its frames, and the output is its frames in a new order, so the cost of a cut does not grow with the text.
No step shuffles.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor, frame_content_size

from contentrec.llm.frames import (
    COMPRESSION_LEVEL,
    FRAME_BYTES,
    FramedText,
    encode_frames,
)
from contentrec.llm.rows import packed, unpacked
from contentrec.llm.settings import prefer_small_arrow_batches

PLAIN = "plain"
# In which order each form gives the prefix (0), the middle (1) and the suffix (2).
PART_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_FIM_RESULT_TYPE = pa.struct(
    {
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.list_(pa.binary()),
    }
)


class Sentinels(NamedTuple):
    """The marks that stand before the three parts."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


def frame_documents(
    documents: DataFrame,
    sentinels: Sentinels = Sentinels(),
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """The documents, to be stored, with ``frames`` and ``has_sentinel`` in place of their ``text``."""
    prefer_small_arrow_batches(documents.sparkSession)
    text = F.coalesce("row.text", F.lit(""))
    has_sentinel = F.greatest(*map(text.contains, sentinels))
    return unpacked(
        packed(documents),
        frames=encode_frames(text, frame_bytes),
        has_sentinel=has_sentinel,
    ).drop("text")


def _seeded_random_ints(seed: int, doc_id: Column) -> list[Column]:
    """Four unsigned 32-bit numbers that any tool can repeat: the start of the SHA-256 of ``seed:id``."""
    digits = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    return [
        F.conv(F.substring(digits, 8 * place + 1, 8), 16, 10).cast("bigint")
        for place in range(4)
    ]


def _rearrange_frames(
    frames: Column, form: Column, cuts: Sequence[Column], sentinels: Sentinels
) -> Column:
    @F.arrow_udf("prefix_chars bigint, middle_chars bigint, output array<binary>")
    def rearrange(
        texts: pa.Array, forms: pa.Array, firsts: pa.Array, seconds: pa.Array
    ) -> pa.Array:
        compressor = ZstdCompressor(COMPRESSION_LEVEL)
        decompressor = ZstdDecompressor()
        marks = [compressor.compress(sentinel.encode()) for sentinel in sentinels]

        def cut(frames: list[dict], form: str, first: int, second: int) -> tuple:
            text = FramedText(frames, compressor, decompressor)
            if form == PLAIN:
                return None, None, list(text.between(text.start, text.end))
            places = text.start, text.seek(first), text.seek(second), text.end
            parts = [
                (mark, *text.between(*ends))
                for mark, ends in zip(marks, pairwise(places))
            ]
            output = [frame for part in PART_ORDERS[form] for frame in parts[part]]
            return places[1].chars, places[2].chars - places[1].chars, output

        return pa.array(
            map(
                cut, *(column.to_pylist() for column in (texts, forms, firsts, seconds))
            ),
            _FIM_RESULT_TYPE,
        )

    return rearrange(frames, form, F.least(*cuts), F.greatest(*cuts))


def fill_in_middle(
    framed: DataFrame,
    seed: int = 0,
    cut_percent: int = 90,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Cut what :func:`frame_documents` made with the same sentinels into prefix, middle and suffix.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` in code points, and ``output``, the compressed
    frames that :func:`contentrec.llm.frames.text_of` reads. Both cuts fall between units, uniformly, so a part may
    be empty. Of the ``cut_percent`` of texts that are cut, ``spm_percent`` get the form ``spm`` (suffix, prefix,
    middle) and the others ``psm``, each part behind its sentinel.

    All other texts are ``plain``: unchanged, and with null lengths. So is every text that is null, empty or holds
    a sentinel. The draws depend on seed and id alone, so rows with one id draw alike, and a null id draws like an
    empty one. A very long text only has more frames. Other columns stay, unless they have the name of an added
    one, and an empty table gives an empty one.
    """
    prefer_small_arrow_batches(framed.sparkSession)
    rows = packed(framed).withColumns(
        {
            "units": F.zeroifnull(F.try_element_at("row.frames.units", F.lit(-1))),
            "draws": F.array(*_seeded_random_ints(seed, F.col("row.doc_id"))),
        }
    )
    units, draws = F.col("units"), F.col("draws")
    is_plain = (
        (units == 0) | F.col("row.has_sentinel") | (draws[2] % 100 >= cut_percent)
    )
    form = (
        F.when(is_plain, PLAIN)
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    cuts = draws[0] % (units + 1), draws[1] % (units + 1)
    cut = rows.withColumn(
        "cut", _rearrange_frames(F.col("row.frames"), form, cuts, sentinels)
    )
    return unpacked(
        cut,
        n_units=units,
        form=form,
        **{field.name: F.col("cut")[field.name] for field in _FIM_RESULT_TYPE},
    )


def restored(
    output: Column | str, form: Column | str, sentinels: Sentinels = Sentinels()
) -> Column:
    """The frames of the original text, from an output and its form alone. Only very short frames are opened."""

    @F.arrow_udf("array<binary>")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        decompressor = ZstdDecompressor()
        parts = {sentinel.encode(): part for part, sentinel in enumerate(sentinels)}
        longest = max(map(len, parts))

        def in_order(frames: list[bytes], form: str) -> list[bytes]:
            if form == PLAIN:
                return frames
            found, current = ([], [], []), None
            for frame in frames:
                content = (
                    decompressor.decompress(frame)
                    if frame_content_size(frame) <= longest
                    else None
                )
                if content in parts:
                    current = found[parts[content]]
                else:
                    current.append(frame)
            return [frame for part in found for frame in part]

        return pa.array(
            map(in_order, outputs.to_pylist(), forms.to_pylist()), pa.list_(pa.binary())
        )

    return restore(output, form)
