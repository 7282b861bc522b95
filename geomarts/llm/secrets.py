"""Secrets in texts: known formats, and strings that compress badly where secrets stand.

A random string costs many bytes even when the compressor already knows the text around it
and the usual identifiers. Each candidate is therefore packed with zstandard against a
dictionary of both, and its added bytes per character are its novelty. Long words and paths that
the text has not used before are new as well, so a novel string must also be made of letter
pairs that are unusual in ordinary words.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.texts import slices

#: Known formats: kind, pattern, group whose length counts, least length.
FORMATS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in FORMATS)

#: Words that secrets stand near, and what may be one within REACH characters of them.
SENSITIVE = re.compile(r"passw|pwd|passphrase|secret|token|(?:api|access|private)[ _-]?key|credential|bearer|authorization", re.I | re.A)
#: One of these is in every text that a sensitive word is in; finding them is far cheaper.
STEMS = ("passw", "pwd", "passphrase", "secret", "token", "key", "credential", "bearer", "authorization")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
REACH = 60
#: The line that a private key follows, the line after it, and the key: long lines and a short rest.
KEY_BEGIN = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
KEY_END = "-----END"
_BREAK = r"(?:\s|\\[nr])+"
KEY = re.compile(rf"[A-Za-z0-9+/=]{{16,}}(?:{_BREAK}[A-Za-z0-9+/=]{{16,}})*(?:(?:{_BREAK}[A-Za-z0-9+/=]+){{1,2}}(?=(?:{_BREAK})?\Z))?")
#: Added bytes per character from which a candidate counts as random.
NOVELTY = 0.5
#: Bits per letter, given the letter before, from which a string is no ordinary word.
SURPRISE = 5.35
#: Characters of the surrounding text on either side that the compressor knows.
AROUND = 1000

#: Identifiers and values that are common in code and settings.
IDENTIFIERS = """
username user_name user_id client_id client_secret access_token refresh_token id_token token_type
password password_hash passphrase credentials secret_key private_key public_key access_key api_key
authorization authentication bearer basic session_id request_id response content_type application/json
application/x-www-form-urlencoded configuration environment variable development production staging
localhost 127.0.0.1 example.com https://www. http://api. /usr/local/bin /etc/ssl/certs /var/log
getElementById addEventListener createElement toString valueOf hasOwnProperty prototype constructor
changeme your_password_here your-api-key-here placeholder undefined none null true false default
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000
"""

#: Ordinary prose and names, from which the usual letter pairs are learned.
ORDINARY = """
The configuration of an application describes where its services and resources are located and how their
connections should be established. Before registration every manufacturer receives documentation that explains
the responsibilities, requirements and recommendations of the international organisation. Understanding these
characteristics is particularly important for administrators, because unauthorised modifications or interruptions
of communication may cause considerable misunderstandings. Nevertheless most representatives consider the
environment trustworthy, straightforward and comprehensive; questions which remain unanswered after the
introduction are forwarded to whoever is available. Quickly exchange the jacket, keep the zipper and watch my box.
Die Geschwindigkeitsbegrenzung und die Versicherungsgesellschaft werden durch Verwaltungsvorschriften geschützt.
Les renseignements concernant votre établissement sont régulièrement communiqués aux gouvernements étrangers.
Las responsabilidades de la administración incluyen el funcionamiento y los procedimientos correspondientes.
getAccountSettings HttpRequestHandler UserProfileController createDatabaseConnection IllegalArgumentException
validate_input_parameters default_timeout_seconds MAX_BUFFER_SIZE NOT_IMPLEMENTED_ERROR test-result-summary
src/main/resources/templates/index home/projects/library/include StringBuilder isVisibleOnScreen parseJsonObject
"""


def _folded(text: str) -> str:
    """Letters in lower case and digits, with a space where a word or a capitalised part begins."""
    return re.sub(r"[^a-z0-9]+", " ", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower())


_USUAL = _folded(ORDINARY)
_ONE, _TWO = Counter(_USUAL), Counter(zip(_USUAL, _USUAL[1:]))


def surprise(text: str) -> float:
    """Bits per letter of a string, when letters follow each other as in ordinary words."""
    letters = " " + _folded(text)
    share = lambda a, b: (_TWO[a, b] + 4 * (_ONE[b] + 0.5) / (len(_USUAL) + 20)) / (_ONE[a] + 4)
    return -sum(log2(share(a, b)) for a, b in zip(letters, letters[1:])) / (len(letters) - 1)


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that text[start:end] adds for each character, when its surroundings are known."""
    known = IDENTIFIERS + text[max(0, start - AROUND) : start] + " " + text[end : end + AROUND]
    primed = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return (len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))) / (end - start)


def _keys(text: str) -> list[tuple[int, int]]:
    """The private keys between their first and last lines, or up to the end of the text."""
    spans = []
    for m in KEY_BEGIN.finditer(text):
        end = text.find(KEY_END, m.end())
        key = KEY.search(text[m.end() : end if end >= 0 else len(text)])
        if key:
            spans.append((m.end() + key.start(), m.end() + key.end()))
    return spans


def _near(text: str, words: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """Candidates within REACH characters after or before one of ``words``."""
    found = set()
    runs = [m.span() for m in CANDIDATE.finditer(text)] if words else []
    run_at = lambda place: runs[bisect_right(runs, (place, len(text))) - 1]
    last = 0
    for begin, at in words:
        for m in CANDIDATE.finditer(text, at, at + REACH + 16):
            found.add((m.start(), run_at(m.start())[1]))
        for m in CANDIDATE.finditer(text, max(last, begin - REACH - 16), begin):
            found.add((max(run_at(m.start())[0], last), m.end()))
        last = at
    return found


def _apart(spans: Iterable[tuple[int, int]], taken: Iterable[tuple[int, int]]) -> set[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``taken``."""
    starts, ends = [], []
    for start, end in sorted(taken):
        starts.append(start)
        ends.append(max(end, ends[-1]) if ends else end)
    before = lambda end: bisect_left(starts, end) - 1
    return {(start, end) for start, end in spans if before(end) < 0 or ends[before(end)] <= start}


def find_secrets(text: str, threshold: float = NOVELTY) -> list[dict]:
    """The spans of ``text`` that look like secrets, by start: kind, start, end, novelty.

    All matches of the known formats are listed. Private keys and other strings
    near a sensitive word are listed as ``novel`` if they reach ``threshold``, are no ordinary words
    and touch none of those matches.
    """
    spans = []
    lower = text.lower()
    sensitive = [m.span() for m in SENSITIVE.finditer(text)] if any(stem in lower for stem in STEMS) else []
    for order, (kind, pattern, group, least) in enumerate(FORMATS):
        if (kind == "assign" and not sensitive) or (kind == "access" and "AKIA" not in text):
            continue
        spans += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = {(start, end) for start, _, _, end in spans}
    keys = _apart(_keys(text) if sensitive else [], taken)
    found = keys | _apart(_near(text, sensitive), taken | keys)
    found = {(start, end) for start, end in found if surprise(text[start:end]) >= SURPRISE}
    spans += [(start, len(FORMATS), "novel", end) for start, end in found]
    measured = [{"kind": kind, "start": start, "end": end, "novelty": novelty(text, start, end)} for start, _, kind, end in sorted(spans)]
    return [s for s in measured if s["kind"] != "novel" or s["novelty"] >= threshold]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]))


def _scan(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [find_secrets(text.as_py() or "", threshold) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, _SPANS)], ["doc_id", "spans"])

    return run


def secret_spans(docs: DataFrame, threshold: float = NOVELTY) -> DataFrame:
    """(doc_id, spans) of every text; a span has kind, start, end (in code points) and novelty.

    Null and empty texts have no spans. Rows with a null or repeated doc_id are searched like
    all others. Further columns of ``docs`` are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan(threshold), "doc_id long, spans array<struct<kind:string,start:long,end:long,novelty:double>>"
    )
