"""Secrets in source, configuration and prose.

Three patterns find assignments to sensitive names, access key ids and long
hexadecimal strings.  On top of them a small lexer reads ``name = literal``
pairs, follows names that are assigned to other names, and scores each literal
by the names it reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.frames import text_function
from trailhead.session import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGNS = re.compile(r"[=:]")
_TOKEN = re.compile(r"""
    (?P<skip>/\*[^*]*\*/)                                          # a comment between a name and its value
  | (?P<escape>\\.)                                              # outside a string it starts none
  | (?P<string>[rbuf]{0,2}(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`(?:[^`\\\n]|\\.)*`))
  | (?P<name>[A-Za-z_$][\w$.-]*)
  | (?P<compare>[=!<>]=+)
  | (?P<assign>:=|=>|=|:)
  | (?P<join>\+)
  | (?P<bracket>[\[\]&*?|])
  | (?P<other>[^\s])""", re.VERBOSE | re.ASCII)
#: A value without quotes, as in shell and YAML files; calls and subscripts are none.
_BARE = re.compile(r"""[ \t]*([^\s"'`,;(){}\[\]<>]++)(?![(\[])""")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*)>([^<>\n]+)</")
#: Pairs like ``name="password" value="..."`` give the name and the literal apart.
_NAMING, _NAMED = {"key", "name", "id"}, {"value", "content"}
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Parts of names that hold secrets, and parts that do so only together with "key".
SENSITIVE = {"password", "passwd", "pwd", "passphrase", "secret", "token", "credential", "credentials", "apikey"}
KEY_OWNERS = {"api", "access", "private", "auth", "encryption", "signing", "master", "client"}
#: Literals that stand for a value set elsewhere.
PLACEHOLDER = re.compile(r"\$\{.*\}|\$\w+|%\(.*\)s?|\{\{.*\}\}|\{.*\}|<.*>|\*+|x+|change_?me|example|placeholder|your[ _-].*"
                         r"|(?:my_?)?(?:password|secret|token)", re.IGNORECASE)
#: Literals that score at least this are reported.
THRESHOLD = 0.5


class Secret(NamedTuple):
    """A finding: ``start`` to ``end`` is the whole match, ``value`` the start of the secret part of it."""

    start: int
    rank: int
    end: int
    value: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def name_weight(name: str) -> float:
    """How surely a variable of this name holds a secret, from 0 to 1."""
    parts = {p.lower() for p in _NAME_PART.findall(name)}
    if parts & SENSITIVE:
        return 1.0
    if "key" in parts and parts & KEY_OWNERS:
        return 0.9
    return 0.6 if parts & {"pass", "auth", "key"} else 0.0


def literal_weight(literal: str) -> float:
    """How much a literal looks like a generated or chosen secret, from 0 to 1."""
    kinds = sum(bool(re.search(k, literal)) for k in (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^A-Za-z0-9]"))
    variety = len(set(literal)) / min(len(literal), 16)
    return min(1.0, 0.25 * kinds + 0.4 * variety) if kinds > 1 and " " not in literal else 0.3 * variety


class Literal(NamedTuple):
    """A literal in a text; in a joined one, ``start`` to ``end`` reaches from the first part to the last."""

    value: str
    start: int
    end: int
    quoted: bool


def _string(token: re.Match) -> Literal:
    start = token.start() + next(i for i, c in enumerate(token[0]) if c in "\"'`") + 1
    return Literal(re.sub(r"\\(.)", r"\1", token.string[start:token.end() - 1]), start, token.end() - 1, True)


def _value(text: str, tokens: list[re.Match], at: int, constants: dict[str, Literal]) -> tuple[Literal | None, int]:
    """The literal after an assignment that ends before token ``at``, and the token where to go on."""
    parts, expected = [], True
    while at < len(tokens):
        token, kind = tokens[at], tokens[at].lastgroup
        if kind == "string":
            parts.append(_string(token))  # strings side by side are one
        elif kind == "name" and expected and parts and token[0] in constants:
            parts.append(constants[token[0]])
        elif kind not in ("skip", "join") and not (token[0] == "(" and not parts):
            break
        expected = kind == "join"
        at += 1
    if at < len(tokens) and tokens[at].lastgroup == "assign" and len(parts) == 1:
        return None, at - 1  # a key of its own
    own = [p for p in parts if p.start >= tokens[0].start()]
    if parts:
        return Literal("".join(p.value for p in parts), own[0].start, own[-1].end, True), at
    return None, at


def _assigning_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the lines that can hold an assignment."""
    at = 0
    for sign in _ASSIGNS.finditer(text):
        if sign.start() >= at:
            start = max(at, text.rfind("\n", at, sign.start()) + 1)
            end = text.find("\n", sign.end())
            at = len(text) if end < 0 else end
            yield start, at


def named_literals(text: str) -> Iterator[tuple[str, Literal]]:
    """Names and the literals assigned to them, in source code, configuration, JSON, YAML and XML.

    Type notes, subscripts, escapes, comments and joined strings are read as
    such.  A name given as a value stands for the literal assigned to it before.
    """
    constants: dict[str, Literal] = {}
    for start, end in _assigning_lines(text):
        tokens = list(_TOKEN.finditer(text, start, end))
        name, naming, at = None, None, 0
        while at < len(tokens):
            token, kind = tokens[at], tokens[at].lastgroup
            at += 1
            if kind in ("name", "string"):
                name = token[0] if kind == "name" else _string(token).value
            elif kind == "assign" and name:
                note = at
                while token[0] == ":" and note < len(tokens) and tokens[note].lastgroup in ("name", "bracket"):
                    note += 1
                if note > at and note < len(tokens) and tokens[note][0] == "=":
                    token, at = tokens[note], note + 1
                literal, after = _value(text, tokens, at, constants)
                if literal is None and (bare := _BARE.match(text, token.end(), end)):
                    literal = constants.get(bare[1], Literal(bare[1], *bare.span(1), False))
                at = max(at, after)
                if literal:
                    constants[name] = literal
                    if name.lower() in _NAMING and literal.value.isidentifier():
                        naming = literal.value
                    else:
                        yield (naming if naming and name.lower() in _NAMED else name), literal
                name = None
            elif kind not in ("skip", "escape", "bracket"):
                name = None
    for element in _ELEMENT.finditer(text):
        yield element[1], Literal(element[2], *element.span(2), True)


def _literals(text: str) -> set[Secret]:
    """Literals whose own or inherited name is sensitive.

    Under a surely sensitive name, any quoted literal counts but a placeholder.
    """
    found = set()
    for name, literal in named_literals(text):
        weight = name_weight(name)
        if weight and len(literal.value) >= 6 and not PLACEHOLDER.fullmatch(literal.value):
            likeness = max(literal_weight(literal.value), THRESHOLD if literal.quoted else 0)
            if weight * likeness >= THRESHOLD:
                found.add(Secret(literal.start, 3, literal.end, literal.start))
    return found


def find_secrets(text: str | None) -> list[Secret]:
    """All findings by start; a literal that a pattern already covers is not repeated.  Null and empty texts have none."""
    text = text or ""
    found = [Secret(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    for rank, pattern in ((1, ACCESS), (2, HEX)):
        found += [Secret(m.start(), rank, m.end(), m.start()) for m in pattern.finditer(text)]
    kept, reach = [], -1
    for secret in sorted([*found, *_literals(text)]):  # patterns stand before literals with the same start
        if secret.rank < 3 or secret.end > reach:
            kept.append(secret)
        reach = max(reach, secret.end if secret.rank < 3 else -1)
    return kept


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with the secret part of every finding replaced; texts without findings stay as they are."""
    parts, done = [], 0
    for value, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if value >= done:
            parts += [text[done:value], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def _summary(text: str | None) -> tuple:
    found = find_secrets(text)
    counts = [sum(s.rank == k for s in found) for k in range(3)]
    return *counts, ",".join(str(s) for s in found if s.rank < 3), ",".join(map(str, found))


#: Column function: findings per pattern, the patterns' spans, and all spans, as ``kind:start:end``.
secret_findings = text_function(_summary, n_assign=pa.int64(), n_access=pa.int64(), n_hex=pa.int64(),
                                base_spans=pa.string(), spans=pa.string())
#: Column function: struct with the masked text.
masked = text_function(lambda text: (mask_secrets(text),), text=pa.string())


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the pattern findings."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return (docs.select("doc_id", secret_findings("text").alias("found"))
            .select("doc_id", "found.n_assign", "found.n_access", "found.n_hex",
                    F.sha2(F.col("found.base_spans"), 256).alias("base_sha256"), "found.spans"))
