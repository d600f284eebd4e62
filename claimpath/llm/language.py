"""Language identification by compression.

Each language gets a zstandard dictionary of raw sample text.  A text is
compressed with every dictionary, block by block to its end, and the language
with the fewest bytes wins: its sample foretells the text best.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageConfig:
    """Bounds of the labelled sample and how texts are compressed.

    At most ``sample_rows`` labelled texts of each language are used, and at
    most ``dictionary_bytes`` of them in all.  A text is accepted when the
    score reaches ``min_score``; 0.55 asks the winner to save 2.9 % of the
    runner-up's bytes, which random letters rarely do and real text does.
    """

    sample_rows: int = 400
    dictionary_bytes: int = 100_000
    block_bytes: int = 4096
    min_score: float = 0.55


def dictionaries(labelled: DataFrame, cfg: LanguageConfig = LanguageConfig()) -> dict[str, bytes]:
    """Raw dictionary content per language from rows ``doc_id, text, lang``.

    The rows are drawn by a hash of their id and each gives its beginning, of
    the length at which all fit; rows without a language or text are not used.
    """
    known = labelled.where("lang is not null and lang <> '' and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = known.select("lang", "doc_id").withColumn("n", F.row_number().over(order)) \
        .where(F.col("n") <= cfg.sample_rows).select("lang", "doc_id", "n")
    longest = cfg.dictionary_bytes // 40
    texts: dict[str, dict[bytes, None]] = {}
    for lang, _, text in sorted(known.join(F.broadcast(drawn), ["lang", "doc_id"])
                                .select("lang", "n", F.substring("text", 1, longest)).collect()):
        texts.setdefault(lang, {})[text.lower().encode()] = None

    def beginnings(own: dict[bytes, None]) -> bytes:
        share = bisect_right(range(cfg.dictionary_bytes + 1), cfg.dictionary_bytes,
                             key=lambda size: sum(min(len(text), size) + 1 for text in own)) - 1
        return b"\n".join(text[:max(share, 0)] for text in own)

    return {lang: beginnings(own) for lang, own in texts.items()}


def identified(docs: DataFrame, content: dict[str, bytes],
               cfg: LanguageConfig = LanguageConfig()) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    ``score`` grows with the share of the runner-up's bytes that the winner
    saves, whatever the text's length; 0.5 is a tie, which goes to the language
    that sorts first.  A null text or one without any
    letter gives ``und``, score 0, and is not accepted.  Columns of ``docs``
    with these names are replaced.
    """
    names = list(content)
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]

    def run(batches):
        import regex
        import zstandard as zstd
        letter = regex.compile(r"\p{L}")
        # Short matches tell languages apart, so matches from four bytes on are searched for.
        search = zstd.ZstdCompressionParameters(
            strategy=zstd.STRATEGY_LAZY, min_match=4, search_log=2, window_log=18, hash_log=17,
            chain_log=17, target_length=16, write_content_size=0)
        packers = []
        for name in names:
            own = zstd.ZstdCompressionDict(content[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=search)
            packers.append(zstd.ZstdCompressor(dict_data=own, compression_params=search))
        for batch in batches:
            best, scores = [], []
            for value in batch["text"]:
                text = value.as_py()
                if not names or text is None or not letter.search(text):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                data = text.lower().encode()
                blocks = [data[i:i + cfg.block_bytes] for i in range(0, len(data), cfg.block_bytes)]
                sizes = np.array([sum(len(p.compress(b)) for b in blocks) for p in packers])
                order = np.argsort(sizes, kind="stable")
                best.append(names[order[0]])
                saved = 1 - sizes[order[0]] / sizes[order[1]] if len(names) > 1 else np.inf
                scores.append(float(1 / (1 + np.exp(-7 * saved))))
            score = pa.array(scores, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(best, pa.string()), score,
                 pc.greater_equal(score, cfg.min_score)],
                [*columns, "lang_pred", "score", "accepted"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema
                      if f.name in columns)
    return docs.select(*columns).mapInArrow(
        run, f"{kinds}, lang_pred string, score double, accepted boolean")
