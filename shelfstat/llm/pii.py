r"""Personal identifiers, found by form and by context (bootstrapped extraction).

Seeds are identifiers of a sure form: e-mail and IP addresses, card and phone
numbers. The two words before them are lexical patterns. Patterns and the strings
that follow them form a graph, on which confidence spreads in rounds: a pattern is
as good as the share of sure identifiers among its strings, a string as good as its best
pattern. Strings that no form recognises but that follow a confident pattern
are reported too, such as a phone number without its ``+``.

Everything is built from DataFrame functions. Defined cases: NULL counts as an
empty text, which has no findings; repeated rows have equal findings; spans
count code points, the end is exclusive. The time for a text grows with its length and
its number of spans. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.sources.sinks import write_intermediate

# Patterns of the sure forms. Each may only start where its first run of characters starts (or the last match ended),
# and takes whole runs at once, so that long runs are read once; neither changes what is found.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"


def _group(digits: int) -> str:
    """A group of up to ``digits`` digits between spaces, such as (743) or 555-3824, that is no IP address."""
    return (r"(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])\(?[0-9](?:[().-]{0,2}+[0-9]){0,%d}+\)?+"
            r"(?=[.:!?)]*+(?:[\s\x22\x27<>,;=]|\z))" % (digits - 1))


# What a pattern may discover: digit groups joined by single spaces, or a run of characters with a digit or @ in it.
# Runs with enough digits for a whole number stand alone.
CANDIDATE = (rf"(?<![^\s\x22\x27<>,;=])(?:\+?{_group(6)}(?: {_group(8)}){{1,18}}+"
             r"|(?=[^\s\x22\x27<>,;=0-9@]*+[0-9@])[^\s\x22\x27<>,;=]++)")

CONTEXT_CHARS = 60
CONTEXT_WORDS = 2
MIN_CONFIDENCE = 0.75
# The rounds end when the confidences of all patterns together rise by less than this; a new pattern adds more.
SMALLEST_RISE = 0.01
JOB = "identifiers"
SPAN = "struct<start: bigint, rank: int, stop: bigint, kind: string, value: string, before: string>"
NO_SPANS = f"cast(array() AS array<{SPAN}>)"
NO_BLOCKS = f"cast(array() AS array<array<{SPAN}>>)"
# Spans of a text that are handled together.
BLOCK = 256


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn(value: str) -> str:
    """Luhn's check: every second digit from the right counts double, and the digits of a double are added up."""
    digit = f"int(substr({_digits(value)}, -i, 1))"
    return (f"aggregate(sequence(1, length({_digits(value)})), 0,"
            f" (total, i) -> total + if(i % 2 = 1, {digit}, {digit} * 2 - if({digit} > 4, 9, 0))) % 10 = 0")


# Kinds in the order of the report: gate (texts that cannot match), form, and what a match must hold to count.
SEEDS = {
    "email": ("contains(text, '@')", EMAIL, lambda v: "true"),
    "ip": ("has_digit", IP, lambda v: f"forall(split({v}, '[.]'), part -> coalesce(try_cast(part AS bigint) <= 255, false))"),
    "card": ("has_digit", CARD, lambda v: f"if(length({_digits(v)}) BETWEEN 14 AND 19, {_luhn(v)}, false)"),
    "phone": ("contains(text, '+')", PHONE, lambda v: f"length({_digits(v)}) BETWEEN 10 AND 15"),
}
# What a string after a confident pattern must hold to be reported as its kind.
SHAPES = f"""CASE kind WHEN 'email' THEN value LIKE '%_@_%' WHEN 'ip' THEN value LIKE '%_._%._%._%' AND length({_digits('value')}) >= 4
    WHEN 'card' THEN length({_digits('value')}) BETWEEN 12 AND 19 ELSE length({_digits('value')}) BETWEEN 7 AND 15 END"""


def _in_blocks(items: str, state: str, inner: str, step: str, after: str) -> str:
    """Fold ``items`` (not empty) in blocks, so that the time grows with their number and not with its square.

    An array that grows by one element at a time is copied every time. Here only the array of a block is: ``inner`` is
    its state at the start, given the state ``s`` before it, ``step`` adds the element ``x`` to its state ``t``, and ``after`` turns the last
    ``t`` into the next ``s``.
    """
    return f"""transform(array({items}), every -> aggregate(
        transform(sequence(1, size(every), {BLOCK}), i -> slice(every, i, {BLOCK})), {state},
        (s, block) -> aggregate(block, {inner}, (t, x) -> {step}, t -> {after})))[0]"""


def _spans(pattern: str, found: str, rule: str, kind: str, rank: int) -> Column:
    """The matches ``found`` that pass ``rule``, with positions summed up from the pieces of text between them.

    ``tail`` is the end of the text up to the last match, so that the text before a span does not depend on other matches.
    """
    matches = f"zip_with(slice(split(text, r'{pattern}', -1), 1, size({found})), {found}, (piece, value) -> struct(piece, value))"
    folded = _in_blocks(
        matches, f"struct(0L AS at, '' AS tail, {NO_BLOCKS} AS done)", f"struct(s.at AS at, s.tail AS tail, {NO_SPANS} AS spans)",
        f"""struct(t.at + length(x.piece) + length(x.value) AS at, right(concat(t.tail, x.piece, x.value), {CONTEXT_CHARS}) AS tail,
            if({rule}, concat(t.spans, array(struct(t.at + length(x.piece) AS start, {rank} AS rank, t.at + length(x.piece) + length(x.value) AS stop,
                '{kind}' AS kind, x.value AS value, right(concat(t.tail, x.piece), {CONTEXT_CHARS}) AS before))), t.spans) AS spans)""",
        "struct(t.at AS at, t.tail AS tail, concat(s.done, array(t.spans)) AS done)")
    return F.expr(f"if(coalesce(size({found}), 0) > 0, flatten(({folded}).done), {NO_SPANS})")


def _untouched() -> Column:
    """The candidates that overlap no sure span, in one pass over both in the order of their starts.

    ``reach`` is how far the sure spans go so far. A candidate that starts behind it is ``held`` until the next span
    starts: behind its end, or within it, which drops the candidate. An empty span at the end releases the last one.
    """
    end = f"cast(struct({2**62}L, 0, {2**62}L, '', '', '') AS {SPAN})"
    none = f"cast(NULL AS {SPAN})"
    folded = _in_blocks(
        f"concat(array_sort(concat(sure, candidate)), array({end}))", f"struct(0L AS reach, {none} AS held, {NO_BLOCKS} AS done)",
        f"struct(s.reach AS reach, s.held AS held, {NO_SPANS} AS spans)",
        f"""struct(if(x.kind = 'candidate', t.reach, greatest(t.reach, x.stop)) AS reach, if(x.kind = 'candidate' AND x.start >= t.reach, x, {none}) AS held,
            if(t.held.stop <= x.start, concat(t.spans, array(t.held)), t.spans) AS spans)""",
        "struct(t.reach AS reach, t.held AS held, concat(s.done, array(t.spans)) AS done)")
    return F.expr(f"if(size(sure) = 0 OR size(candidate) = 0, candidate, flatten(({folded}).done))")


def _sure_and_candidate_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, text hash, the spans of a sure form, and the candidates that none of them touches."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).withColumn("has_digit", F.col("text").rlike("[0-9]"))
    forms = {kind: (gate, pattern, rule("x.value")) for kind, (gate, pattern, rule) in SEEDS.items()}
    forms["candidate"] = ("has_digit OR contains(text, '@')", CANDIDATE, "true")
    found = rows.select("id", "text", *(F.expr(f"if({gate}, regexp_extract_all(text, r'{pattern}', 0), NULL)").alias(kind)
                                        for kind, (gate, pattern, _) in forms.items()))
    spans = found.select("id", F.xxhash64("text").alias("hash"), *(
        _spans(pattern, kind, rule, kind, rank).alias(kind) for rank, (kind, (_, pattern, rule)) in enumerate(forms.items())))
    sure = F.array_sort(F.concat(*SEEDS)).alias("sure")
    return spans.select("id", "hash", sure, "candidate").select(
        "id", "hash", "sure", _untouched().alias("candidates"))


def _context(before: str) -> Column:
    """The last words before a string, lower-cased; NULL if there is none.

    Words with a digit or @, and a first word that may be cut off, all count as the word 0.
    """
    marked = F.regexp_replace(F.lower(before), rf"^(?=[\s\S]{{{CONTEXT_CHARS}}})\S++|[^\s0-9@]*+[0-9@]\S*+", "0")
    words = F.filter(F.split(marked, r"\s+"), lambda word: word != "")
    last = F.slice(words, -F.least(F.lit(CONTEXT_WORDS), F.size(words)), F.lit(CONTEXT_WORDS))
    return F.when(F.size(words) > 0, F.array_join(last, " "))


def confident_patterns(occurrences: DataFrame) -> DataFrame:
    """Score the graph of patterns and strings; returns the patterns (context, kind) that are sure enough.

    ``occurrences`` has context, value and kind, the latter ``candidate`` for
    strings of no sure form. A pattern's confidence is the summed confidence of
    its distinct strings over their number plus one, so one or two seeds never suffice.
    """
    edges = write_intermediate(occurrences.where("context IS NOT NULL").groupBy("context", "value").agg(
        F.min(F.when(F.col("kind") != "candidate", F.col("kind"))).alias("kind")), JOB, "edges")
    sizes = edges.groupBy("context").agg(F.count("*").alias("strings"))
    seeds = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("confidence")).distinct()
    strings, total = seeds, 0.0
    while True:
        support = edges.select("context", "value").join(strings, "value").groupBy("context", "kind").agg(F.sum("confidence").alias("sum"))
        patterns = support.join(sizes, "context").select("context", "kind", (F.col("sum") / (F.col("strings") + 1)).alias("confidence"))
        patterns = write_intermediate(patterns.where(F.col("confidence") >= MIN_CONFIDENCE), JOB, "patterns")
        before, total = total, patterns.agg(F.sum("confidence")).first()[0] or 0.0
        if total - before < SMALLEST_RISE:
            return patterns.select("context", "kind")
        reached = edges.where("kind IS NULL").select("context", "value").join(patterns, "context").where(SHAPES)
        strings = seeds.union(reached.groupBy("value", "kind").agg(F.max("confidence").alias("confidence")))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, the ``hash`` of its text, and its spans, ``sure`` by form and ``discovered`` by context.

    A span has start, rank (order of its kind), stop, kind, value and the text before it.
    """
    rows = write_intermediate(_sure_and_candidate_spans(docs, id_col, text_col), JOB, "spans")
    each = rows.select("id", "hash", F.explode(F.concat("sure", "candidates")).alias("span")).select("id", "hash", "span", "span.value", "span.kind", _context("span.before").alias("context"))
    patterns = confident_patterns(each.select("context", "value", "kind"))
    after = each.where("kind = 'candidate'").drop("kind").join(patterns, "context").where(SHAPES)
    rank = F.expr(f"array_position(array({', '.join(repr(k) for k in SEEDS)}), kind) - 1").cast("int")
    span = F.struct("span.start", rank.alias("rank"), "span.stop", "kind", "value", "span.before")
    discovered = after.select("id", "hash", span.alias("span")).groupBy("id", "hash").agg(F.array_sort(F.collect_set("span")).alias("discovered"))
    joined = rows.alias("r").join(discovered.alias("d"), F.expr("r.hash = d.hash AND r.id <=> d.id"), "left")
    return joined.select("r.id", "r.hash", "sure", F.coalesce("discovered", F.expr(NO_SPANS)).alias("discovered"))


def _redacted() -> Column:
    """``text`` with every one of its ``spans`` replaced by the kind in brackets.

    Overlapping spans are replaced from the start of the first to the end of the last. Each block of spans cuts its own
    ``part`` off the ``rest`` of the text.
    """
    folded = _in_blocks(
        "spans", "struct(0L AS at, text AS rest, cast(array() AS array<string>) AS done)",
        """struct(s.at AS at, s.at AS origin, substring(s.rest, 1, int(greatest(0, array_max(transform(block, x -> x.stop)) - s.at))) AS part,
            cast(array() AS array<string>) AS parts)""",
        """struct(greatest(t.at, x.stop) AS at, t.origin AS origin, t.part AS part, if(x.start < t.at, t.parts, concat(t.parts,
            array(substring(t.part, int(t.at - t.origin) + 1, int(x.start - t.at)), concat('[', upper(x.kind), ']')))) AS parts)""",
        "struct(t.at AS at, substring(s.rest, int(t.at - s.at) + 1) AS rest, concat(s.done, array(array_join(t.parts, ''))) AS done)")
    return F.expr(f"transform(array({folded}), s -> concat(array_join(s.done, ''), s.rest))[0]")


def redact_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every identifier in the text replaced by its kind in brackets, such as [EMAIL]; columns may have any names."""
    found = find_identifiers(docs, id_col, text_col).select("id", "hash", F.array_sort(F.concat("sure", "discovered")).alias("spans"))
    found = found.where("size(spans) > 0").dropDuplicates(["id", "hash"])
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{id_col}`").alias("key"), F.xxhash64(f"`{text_col}`").alias("text_hash"))
    joined = rows.join(found, F.expr("text_hash = hash AND key <=> id"), "left").select("row", F.col(f"row.`{text_col}`").alias("text"), "spans")
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(_redacted())
    return joined.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
