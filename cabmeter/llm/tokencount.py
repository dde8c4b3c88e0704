"""Token counts under a unigram vocabulary without building the tokens: count-only Viterbi.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character; dynamic programming carries the best
score and its number of pieces. Ties go as in the usual unigram tokenizers: the first candidate in order of start
stays, so the longest piece wins; a character without a piece of its own may be an unknown piece, scored ten below the
lowest piece and written as one piece for each of its UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Chunks whose counts a worker keeps; beyond this number it starts afresh.
KEPT_CHUNKS = 500_000


def vocabulary(model_file: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece model, without control, unknown, byte and unused pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}


def chunk_counter(pieces: dict[str, float]) -> Callable[[str], int]:
    """Counts the pieces of the best segmentation of one chunk, and remembers no more of it than the longest piece."""
    automaton = ahocorasick.Automaton()
    for piece, score in pieces.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
    kept = max(map(len, pieces), default=1) + 1

    def count(chunk: str) -> int:
        best, held = [0.0] * kept, [0] * kept
        matches = automaton.iter(chunk)
        following = next(matches, None)
        for end, letter in enumerate(chunk, 1):
            found = []
            while following and following[0] == end - 1:
                found.append(following[1])
                following = next(matches, None)
            found.sort(reverse=True)
            highest, n = None, 0
            for length, score in found:
                score += best[(end - length) % kept]
                if highest is None or score > highest:
                    highest, n = score, held[(end - length) % kept] + 1
            if not found or found[-1][0] > 1:
                score = unknown + best[(end - 1) % kept]
                if highest is None or score > highest:
                    highest, n = score, held[(end - 1) % kept] + len(letter.encode())
            best[end % kept], held[end % kept] = highest, n
        return held[len(chunk) % kept]

    return count


def count_tokens(documents: DataFrame, model_file: str | None = None, pieces: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, n_tokens) for each document of (doc_id, text).

    Spaces become ``▁``, one is put in front, and the text is cut before each of them; no piece spans a cut. NULL and
    empty texts have 0 tokens. The vocabulary comes from a sentencepiece file (by default ``piece_bpe_32k.model`` in
    the folder TOKENIZER_DIR), which only the driver reads.
    """
    if pieces is None:
        pieces = vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = chunk_counter(shared.value), {}

        def total(text: str | None) -> int:
            if not text:
                return 0
            found = 0
            for word in text.replace(SPACE, " ").removeprefix(" ").split(" "):
                n = known.get(word)
                if n is None:
                    n = count(SPACE + word)
                    if len(word) <= 64:
                        if len(known) >= KEPT_CHUNKS:
                            known.clear()
                        known[word] = n
                found += n
            return found

        for batch in batches:
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([total(text.as_py()) for text in texts], pa.int64())], ["doc_id", "n_tokens"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {id_type}, n_tokens long")
