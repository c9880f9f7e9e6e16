"""Find credentials in text, linking the parts of one credential.

Strong candidates carry their own evidence: a value assigned to a secret's
name, an access key id, or a long run of hexadecimal digits.  Weak candidates
(account names, endpoints, bare random-looking keys) are common in harmless
text, so each is reported only where the parts that complete it lie close by.
Closeness is an interval join inside the text: a weak part is linked when parts
of the complementary kinds lie within a set number of characters of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import let, match_spans

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_MIN = 12
ASSIGNED_VALUE = (r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
                  r"""[A-Za-z0-9+/_.=-]{12,}""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"

ACCOUNT = (r"""(?i)(?<![a-z0-9])(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key_?id)["']?"""
           r"""\x20*[:=]\x20*["']?[a-z0-9@._-]{3,}""")
SCHEME = r"(?i)(?<![a-z0-9])(?:https?|jdbc:[a-z]+|s3a?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://"
ENDPOINT = SCHEME + r"""[^\s"'<>|]{4,}"""
ENDPOINT_USER = f"({SCHEME})" + r"""[^\s"'<>|/?#]+@"""
BARE_KEY = (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?=[A-Za-f0-9+/]*+[g-z])"
            r"[A-Za-z0-9+/]{32,}")

#: Order in which spans that start at the same place are listed.
KINDS = ("assign", "access", "hex", "account", "endpoint", "key")
REACH = 512  # characters between the parts of one credential, at most
SECTION = 8192


def _spans(text: Column, kind: str, pattern: str, *signs: str) -> Column:
    found = match_spans(text, pattern, *signs)
    if kind == "assign":  # short values are matched, so that later matches stay in step, and then dropped
        found = F.filter(found, lambda s: F.length(F.regexp_extract(s["match"], pattern, 2)) >= ASSIGNED_MIN)
    rank = F.lit(KINDS.index(kind))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), rank.alias("rank"),
                                                 F.lit(kind).alias("kind"), s["end"].alias("end")))


def _near(parts: Column, *kinds: Column) -> Column:
    """The parts with a part of every one of the given kinds at most ``REACH`` characters away.

    A part is only held against those that reach into its own sections of the
    text.
    """
    def sections(others: Column) -> Column:
        last = F.floor(F.coalesce(F.array_max(F.transform(parts, lambda s: s["end"])), F.lit(0)) / SECTION)
        return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.filter(others, lambda o: (
            o["start"] <= (i + 1) * SECTION + REACH) & (o["end"] >= i * SECTION - REACH)))

    def linked(found: Column, others: Column) -> Column:
        def close(s: Column, placed: Column) -> Column:
            first, last = (F.floor(s[edge] / SECTION).cast("int") for edge in ("start", "end"))
            return F.exists(F.flatten(F.slice(placed, first + 1, last - first + 1)), lambda o: (
                o["start"] <= s["end"] + REACH) & (o["end"] >= s["start"] - REACH))

        return F.when((F.size(found) > 0) & (F.size(others) > 0), let(sections(others), lambda placed: F.filter(
            found, lambda s: close(s, placed)))).otherwise(F.slice(found, 1, 0))

    for others in kinds:
        parts = linked(parts, others)
    return parts


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``strong`` and ``linked`` to the documents: arrays of found spans.

    A span has ``start``, ``rank``, ``kind`` and ``end`` (code points, end
    exclusive); arrays are ordered by start, then kind.  ``strong`` holds the
    kinds assign, access and hex; ``linked`` the weak parts that are completed
    by others: a bare key by an account, access key id or endpoint; an account
    by a secret; an endpoint by both an account and a secret.  A null text
    counts as empty, and texts without secrets get empty arrays.  Input columns
    of these names are replaced; rows are neither dropped nor merged.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("strong", "linked")]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    strong = F.concat(_spans(body, "assign", ASSIGNED, ":", "="), _spans(body, "access", ACCESS_KEY, "AKIA"),
                      _spans(body, "hex", HEX_RUN))
    weak = F.struct(_spans(body, "account", ACCOUNT, ":", "=").alias("account"), _spans(body, "endpoint", ENDPOINT, "://").alias("endpoint"),
                    _spans(body, "key", BARE_KEY).alias("key"))

    def link(parts: Column) -> Column:
        weak_parts, sure = parts["weak"], parts["strong"]
        accounts = F.concat(weak_parts["account"], F.filter(sure, lambda s: s["kind"] == "access"))
        secrets = F.concat(weak_parts["key"], F.filter(sure, lambda s: s["kind"] != "access"))
        return F.sort_array(F.concat(
            _near(weak_parts["account"], secrets),
            _near(weak_parts["endpoint"], accounts, secrets),
            _near(weak_parts["key"], F.concat(accounts, weak_parts["endpoint"]))))

    found = docs.select(*kept, F.struct(strong.alias("strong"), weak.alias("weak")).alias("_parts"))
    return found.select(*kept, F.sort_array("_parts.strong").alias("strong"),
                        let(F.col("_parts"), link).alias("linked"))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets in each text by ``[secret]``, keeping everything else.

    Takes the result of ``find_secrets``.  Values assigned to a secret's name
    go and the name stays.  In a text where weak parts were linked, all bare
    keys and accounts go, and the user and password in endpoints, for one known
    part gives the others away.
    """
    def hide_strong(part: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(F.regexp_replace(
            part, ASSIGNED_VALUE, "$1[secret]"), ACCESS_KEY, "[secret]"), HEX_RUN, "[secret]")

    body = F.col(f"`{text}`")
    # endpoints first, while their addresses are still whole
    linked = hide_strong(F.regexp_replace(body, ENDPOINT_USER, "$1[secret]@"))
    linked = F.regexp_replace(F.regexp_replace(linked, BARE_KEY, "[secret]"), ACCOUNT, "[account]")
    clean = F.when(F.size("linked") > 0, linked).when(F.size("strong") > 0, hide_strong(body)).otherwise(body)
    return docs.withColumn(text, clean)
