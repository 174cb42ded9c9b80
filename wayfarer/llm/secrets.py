"""Find credentials in texts by fixed forms and by how little a compressor can do with them.

A secret is new wherever it stands: neither the text around it nor the names that code is made of
help to shorten it. Each candidate is therefore compressed with zstandard after its surroundings,
by a compressor primed with a dictionary of identifiers; the bytes it adds, per character, are its
novelty. Strings of a fixed credential form are always reported, with their novelty. Strings that
merely follow a sensitive word are reported if they are novel enough.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters as _LETTERS
from string import digits as _DIGITS

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In order of precedence among spans that begin together.
KINDS = ("assign", "access", "hex", "novel")
MASK = "[SECRET]"
#: Bytes a character must add at least, characters of surroundings on each side that prime the compressor.
MIN_NOVELTY, AROUND = 0.6, 256
#: Characters that are compressed at once, at most.
PIECE = 4096

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
#: What parts a value from its name within a candidate; at the candidate's end it is padding.
_EQUALS = re.compile(r"=+")
_SENSITIVE = re.compile(r"(auth\w*|bearer|credentials?|private|pass\w*|pwd|secret\w*|token|key|signature|cookie|session\w*)[^\w\n]{1,6}$", re.ASCII | re.IGNORECASE)

#: Words that names in source code and settings are made of.
IDENTIFIERS = """
abstract access account action address admin application argument array assert async attribute author authorization await
background base64 boolean branch browser buffer build button cache callback cancel catch certificate channel charset check
class client cluster column command comment commit common component config configuration connection console constructor
container content context controller cookie count create credentials current database dataset datetime debug default define
delete dependency deploy description development dictionary directory disable display document domain download element email
enable encoding endpoint engine entity environment error event example exception execute export expression extension
factory false feature field filename filter finally float folder format function generate global group handler hash header
height hidden history hostname identifier image implements import include index initialize input insert instance integer
interface internal invalid iterator javascript keyboard language layout length library license listener loader local
location logger login manager mapping memory message metadata method middleware migration model module mutable namespace
network node null number object offset operator option output override package parameter parent parse password path pattern
payload permission platform plugin pointer port prefix previous private process production profile project property protected
protocol provider proxy public query queue random readonly record redirect reference region register release remote render
repository request require reset resource response result return role router sandbox schedule schema scope script search
secret section security select sequence server service session settings signature socket source standard start state static
status storage stream string struct style submit subscribe success suffix super switch symbol system table target template
terminal test thread throw timeout timestamp title token trace transaction transform transport trigger tuple type undefined
unique update upload username utility validate value variable vector verbose version virtual visible void volatile warning
webhook widget width window worker workspace wrapper write xmlhttprequest yield
your_api_key_here your-secret-token-here changeme placeholder example_password my_secret_key insert_token_here xxxxxxxxxxxxxxxx
0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz
"""


class _Novelty:
    def __init__(self, identifiers: str):
        words = identifiers.split()
        names = " ".join(words + [w.upper() for w in words] + [w.capitalize() for w in words])
        primer = zstandard.ZstdCompressionDict(names.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_dict_id=False)

        self.end, self.reached, self.newest = None, 0, {}

    def __call__(self, text: str, start: int, end: int) -> float:
        """Compressed bytes that the span adds to its surroundings, for each of its characters; of a long span, those of its newest piece.

        Pieces are counted from the end, so spans with one end share them and each is compressed once.
        """
        if end - start <= PIECE:
            return self._added(text, start, end, end)
        if self.end != (id(text), end):
            self.end, self.reached, self.newest = (id(text), end), end, {end: 0.0}
        first = end - (end - start - PIECE // 2) // PIECE * PIECE
        while self.reached > first:
            at = self.reached - PIECE
            self.newest[at] = max(self.newest[self.reached], self._added(text, at, self.reached, end))
            self.reached = at
        return max(self._added(text, start, first, end), self.newest[first])

    def _added(self, text: str, start: int, stop: int, end: int) -> float:
        piece = text[start:stop]
        primer = (text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]).replace(piece, "").encode(errors="replace")
        return (len(self.size.compress(primer + piece.encode())) - len(self.size.compress(primer))) / len(piece)


def _stretches(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches of text that the spans hold together."""
    starts, ends = [], []
    for _, a, z in sorted(spans, key=lambda s: s[1]):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], z)
        else:
            starts.append(a)
            ends.append(z)
    return starts, ends


def find_spans(text: str, novelty: _Novelty) -> list[tuple[str, int, int, float]]:
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    spans = [(*f, novelty(text, *f[1:])) for f in found]
    starts, ends = _stretches(found)
    for m in _CANDIDATE.finditer(text):
        end, last = m.end(), None
        for start in (m.start(), *(v.end() + m.start() for v in _EQUALS.finditer(m[0]))):
            if end - start < 16:
                break
            if not _SENSITIVE.search(text[max(0, start - 40):start]):
                continue
            if last is None:  # where the last digit and the last letter stand
                last = min(max((m.start() + i for i in map(m[0].rfind, signs) if i >= 0), default=-1) for signs in (_DIGITS, _LETTERS))
            held = bisect_right(starts, start) - 1
            if last < start or held >= 0 and ends[held] >= end:
                continue
            if (n := novelty(text, start, end)) >= MIN_NOVELTY:
                spans.append(("novel", start, end, n))
                break
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifiers: str = IDENTIFIERS) -> DataFrame:
    """``doc_id, spans`` of every row; a span has ``kind``, ``start``, ``end`` and ``novelty``.

    Positions count characters from 0, the end not included; spans come by start, then by the order
    of KINDS. Null and empty texts have no spans. Rows may repeat; other columns are ignored.
    """
    spans = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "novelty": pa.float64()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _Novelty(identifiers)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                found = [[dict(zip(("kind", "start", "end", "novelty"), s, strict=True)) for s in find_spans(t or "", novelty)] for t in batch["text"].to_pylist()]
                yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, spans)})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint,novelty:double>>")


def redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with MASK in place of each span; spans that overlap are taken together."""
    out, at = [], 0
    for _, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, text_col: str = "text", identifiers: str = IDENTIFIERS) -> DataFrame:
    """All rows of ``docs``, with the credentials in their texts replaced by MASK; null texts stay null."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = _Novelty(identifiers)
        for whole in batches:
            at = whole.schema.get_field_index(text_col)
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [t and redact(t, find_spans(t, novelty)) for t in batch[text_col].to_pylist()]
                yield batch.set_column(at, text_col, pa.array(texts, whole.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
