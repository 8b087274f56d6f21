"""Personal data replaced by consistent surrogates.

E-mail addresses, phone numbers, IP addresses, card and account numbers,
national ids and titled names are replaced by made-up values of the same kind:
digits stay digits, letters keep script and case, separators stay, and a name
keeps the gender its title gives. Where a text names someone with a title, each
word of that name is replaced in the rest of the text too. A surrogate depends only on a secret key and
the value, so a value gets the same surrogate in every document (coreference).

Two values must not share a surrogate, and no surrogate may be a value that
really occurs. Both are checked over the distinct values of the whole corpus; a
value that loses moves on to its next variant until no collision is left. These
checks shuffle the found values only. Texts are never shuffled unless some
values needed another variant and those are too many to broadcast.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

# Titles before a name, by gender.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н")

_END = r"(?!\p{N})"
_TITLE = rf"(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? (?:(?:Dr|Prof)\.? )*+"
# A name's word: inner capitals, hyphens and apostrophes belong to it, a possessive 's does not.
_JOIN = r"(?:-|['’](?!s(?!\p{L})))"
_WORD = (rf"(?:\p{{Ll}}{{1,3}}{_JOIN})?\p{{Lu}}(?:\.(?= ?\p{{Lu}})|[\p{{L}}\p{{M}}]++(?:{_JOIN}[\p{{L}}\p{{M}}]++)*+"
         rf"|(?:{_JOIN}[\p{{L}}\p{{M}}]++)++)")
# More capitalised words in a row are a headline or a list.
MAX_NAME_WORDS = 10
_PARTICLES = ("(?:(?:von|vom|van|der|den|dem|de|del|della|di|da|das|do|dos|du|la|le|las|los|zu|zum|zur|af|av|ten|ter|"
              "bin|bint|ibn|al|el|und|y|e|фон|де) ){0,3}")
# Each kind's pattern; all start where no letter or digit comes before. Unbounded groups
# never give back what they took (++, *+): otherwise a match goes one call deeper for each
# repetition, until the stack is full.
KINDS = {
    "ip": rf"(?<!\p{{N}}\.)(?:\d{{1,3}}\.){{3}}\d{{1,3}}{_END}",
    "card": (rf"\d{{4}}[ -]?\d{{4}}[ -]?\d{{4}}[ -]?\d{{1,7}}{_END}"
             rf"|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}{_END}"),
    # An address or amount may follow a number; its point must not be the number's end.
    "phone": (rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}(?!\.?\p{{N}})"
              # One-digit area codes, if the whole number is long enough.
              rf"|\+\d{{1,3}}[ .-](?=(?:[ .-]?\d){{8}})\d(?:[ .-]?\d{{2,4}}){{2,5}}(?!\.?\p{{N}})"
              # National numbers with spaces; a date has fewer digits.
              rf"|0(?=(?: ?\d){{8}})\d{{1,4}}(?: \d{{2,8}}){{1,4}}(?!\.?\p{{N}})"
              rf"|\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{3,4}}{_END}"
              rf"|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}{_END}"),
    "national_id": rf"\d{{3}}-\d{{2}}-\d{{4}}{_END}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@"
              r"(?:[\p{L}\p{N}-]++\.(?=\p{L}{2}|[\p{L}\p{N}-]++\.[\p{L}\p{N}]))++\p{L}{2,}",
    "name": rf"{_TITLE}{_PARTICLES}{_WORD}(?: ?(?<=[ .]){_PARTICLES}{_WORD}){{0,{MAX_NAME_WORDS - 1}}}+",
}
_START = r"(?<![\p{L}\p{N}])"
ANY = f"{_START}(?:{'|'.join(KINDS.values())})"
# A cheap test that every text with personal data passes: most texts need no more.
SUSPECT = rf"[0-9@]|{_TITLE}\p{{L}}"

LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя"
# Syllables of made-up names and their endings (male, female) by script.
SYLLABLES = {
    "latin": (["ba", "be", "bo", "da", "de", "do", "fa", "fe", "ga", "ha", "ja", "jo", "ka", "ke", "la", "le",
               "li", "lo", "ma", "me", "mi", "mo", "na", "ne", "ni", "pa", "ra", "re", "ri", "ro", "sa", "ta"],
              "n", "na"),
    "cyrillic": (["ба", "бе", "бо", "ва", "ве", "га", "да", "де", "до", "за", "ка", "ки", "ла", "ле", "ли", "ло",
                  "ма", "ме", "ми", "мо", "на", "не", "ни", "па", "ра", "ре", "ри", "ро", "са", "та", "те", "ти"],
                 "н", "на"),
}
# Values that needed another variant are broadcast up to this many rows.
BROADCAST_ROWS = 10_000


def _byte(digest: Column, i) -> Column:
    """The i-th byte of a 128-character hex digest, from 0, wrapping around."""
    at = i % 64 * 2 + 1
    return F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int")


def _letter(alphabet: str, byte: Column) -> Column:
    return F.substring(F.lit(alphabet), byte % len(alphabet) + 1, F.lit(1))


def _same_shape(value: Column, digest: Column, kept: Column) -> Column:
    """``value`` with digits and letters replaced by others of their script and
    case; its first ``kept`` characters and all other characters stay."""

    def replaced(char, i):
        byte = _byte(digest, i)
        lower = (F.when(char.rlike(r"\p{IsCyrillic}"), _letter(CYRILLIC, byte))
                  .otherwise(_letter(LATIN, byte)))
        return (F.when(i < kept, char)
                 .when(char.rlike(r"\p{Nd}"), (byte % 10).cast("string"))
                 .when(char.rlike(r"\p{Lu}"), F.upper(lower))
                 .when(char.rlike(r"\p{L}"), lower)
                 .otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _made_up_name(digest: Column, kind: Column, value: Column) -> Column:
    def of(script):
        syllables, male, female = SYLLABLES[script]
        pool = F.array(*map(F.lit, syllables))
        parts = [F.element_at(pool, _byte(digest, F.lit(i)) % len(syllables) + 1) for i in range(4)]
        return F.concat(F.initcap(F.concat(*parts)),
                        F.when(kind == "name_f", female).otherwise(male))

    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def surrogate(kind: Column, value: Column, variant: Column, key: str) -> Column:
    """The made-up value that stands for ``value``."""
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, variant.cast("string")), 512)
    # As a lambda's argument the digest is computed once, not for each character.
    return F.get(F.transform(F.array(digest), lambda d: _made_from(d, kind, value)), F.lit(0))


def _made_from(digest: Column, kind: Column, value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."),
                         lambda _, i: (_byte(digest, i) % 254 + 1).cast("string"))
    # A phone number keeps its country code, an IBAN its country.
    kept = (F.when((kind == "phone") & value.startswith("+"),
                   F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[^\d])", 0)))
             .when(kind == "iban", 2).otherwise(0))
    return (F.when(kind == "ip", F.array_join(octets, "."))
             .when(kind.startswith("name"), _made_up_name(digest, kind, value))
             .otherwise(_same_shape(value, digest, kept)))


def _kind(match: Column) -> Column:
    """The kind of a match that is no name."""
    kind = F
    for name, pattern in KINDS.items():
        if name != "name":
            kind = kind.when(match.rlike(f"^(?:{pattern})$"), name)
    return kind.otherwise("card")


def _pieces(name: Column) -> Column:
    """A name without its title, cut before and after each space and hyphen."""
    return F.split(F.regexp_replace(name, f"^{_TITLE}", ""), r"(?<=[ -])|(?=[ -])")


def _is_name(piece: Column) -> Column:
    """Whether a piece is replaced; particles and separators stay."""
    return piece.rlike(r"\p{Lu}")


def _values(match: Column) -> Column:
    """What a match is replaced by parts: a name's words after its title, else all of it."""
    kind, text = match["kind"], match["text"]
    parts = F.when(kind.startswith("name"), F.filter(_pieces(text), _is_name)).otherwise(F.array(text))
    return F.transform(parts, lambda v: F.struct(kind.alias("kind"), v.alias("value")))


def _with_matches(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with the text's pattern, ``__pattern``, and its matches (kind, text), ``__found``.

    The pattern also finds the words of the text's titled names where they stand
    without a title. ``__found`` is NULL where a cheap test already says that
    there are no matches.
    """
    text = F.col(text_col)
    titled = F.when(text.rlike(f"{_TITLE}\\p{{L}}"),
                    F.regexp_extract_all(text, F.lit(f"{_START}{KINDS['name']}"), F.lit(0)))
    female = lambda match: match.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\.? ")
    # An initial alone names nobody.
    words = lambda names: F.array_distinct(F.flatten(F.transform(
        names, lambda n: F.filter(_pieces(n), lambda p: _is_name(p) & ~p.endswith(".") & (F.length(p) > 1)))))
    known = F.array_union("__women", "__men")
    mentions = F.concat(F.lit(f"{ANY}|{_START}(?:"), F.array_join(known, "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    is_title = lambda match: match.rlike(f"^{_TITLE}")
    kind = lambda m: (F.when(is_title(m), F.when(female(m), "name_f").otherwise("name_m"))
                       .when(F.array_contains("__women", m), "name_f")
                       .when(F.array_contains("__men", m), "name_m").otherwise(_kind(m)))
    return (docs.withColumn("__titled", titled)
                .withColumn("__women", words(F.filter("__titled", female)))
                .withColumn("__men", words(F.filter("__titled", lambda m: ~female(m))))
                .withColumn("__pattern", F.when(F.size(known) > 0, mentions).otherwise(ANY))
                .withColumn("__found", F.when(text.rlike(SUSPECT), F.regexp_extract_all(text, "__pattern", F.lit(0))))
                .withColumn("__found", F.transform("__found", lambda m: F.struct(kind(m).alias("kind"), m.alias("text"))))
                .drop("__titled", "__women", "__men"))


def variants_in_conflict(found: DataFrame, key: str) -> DataFrame:
    """(kind, value, variant) of the distinct values whose first surrogate collides.

    Of values that share a surrogate, the smallest keeps it; a surrogate equal
    to a value that occurs is kept by none.
    """
    real = found.select("kind", "value").distinct().checkpoint()
    current = real.withColumn("variant", F.lit(0))
    while True:
        made = current.withColumn("made", surrogate(F.col("kind"), F.col("value"), F.col("variant"), key))
        lost = (made.select("made", "kind", "value")
                    .unionByName(real.select(F.col("value").alias("made"), F.lit(None).cast("string").alias("kind"),
                                             F.lit(None).cast("string").alias("value")))
                    .groupBy("made").agg(F.count("value").alias("sharing"), F.count("*").alias("rows"),
                                         F.min(F.struct("value", "kind")).alias("first"),
                                         F.min(F.when(F.col("value").isNotNull(), F.struct("value", "kind")))
                                          .alias("keeper"))
                    .where((F.col("sharing") > 0) & (F.col("rows") > 1))
                    .select("made", F.when(F.col("sharing") == F.col("rows"), F.col("keeper")).alias("keeper"))
                    .checkpoint())
        if not lost.limit(1).count():
            return current.where("variant > 0")
        moved = (F.col("lost") & ~F.struct("value", "kind").eqNullSafe(F.col("keeper"))).cast("int")
        current = (made.join(lost.withColumn("lost", F.lit(True)), "made", "left")
                       .select("kind", "value",
                               (F.col("variant") + F.coalesce(moved, F.lit(0))).alias("variant"))
                       .checkpoint())


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text",
                          count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by surrogates.

    All other columns and all rows stay; texts without personal data stay as
    they are, NULL stays NULL. ``count_col`` names a column for the number of
    replacements. ``key`` is secret: with it, surrogates can be recomputed.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.col(text_col)
    # A plain explode would first filter by __found, and search the text again for each match.
    matched = _with_matches(docs, text_col)
    found = (matched.select(F.explode_outer("__found").alias("match")).where("match IS NOT NULL").distinct()
                 .select(F.explode(_values(F.col("match"))).alias("v")).select("v.*"))
    moved = variants_in_conflict(found, key)
    if moved.limit(1).count():
        # Variants of the values of each text, by the text's hash: should two
        # texts share a hash, they share a table of variants, which is harmless.
        owners = (matched.select(F.xxhash64(text).alias("__text"), F.explode_outer("__found").alias("match"))
                      .where("match IS NOT NULL").distinct().select("__text", F.explode(_values(F.col("match"))).alias("v"))
                      .select("__text", "v.*"))
        variants = (owners.join(moved, ["kind", "value"])
                          .groupBy("__text").agg(F.map_from_entries(F.collect_set(F.struct(
                              F.concat_ws("\n", "kind", "value"), "variant"))).alias("__variants"))
                          .checkpoint())
        if variants.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            variants = F.broadcast(variants)
        docs_out = matched.withColumn("__text", F.xxhash64(text)).join(variants, "__text", "left")
        variant = lambda v: F.coalesce(
            F.try_element_at("__variants", F.concat_ws("\n", v["kind"], v["value"])), F.lit(0))
    else:
        docs_out, variant = matched, lambda v: F.lit(0)

    def rewritten(match):
        kind, value = match["kind"], match["text"]
        made = lambda v: surrogate(kind, v, variant({"kind": kind, "value": v}), key)
        name = F.array_join(F.transform(_pieces(value), lambda p: F.when(_is_name(p), made(p)).otherwise(p)), "")
        return F.when(kind.startswith("name"), F.concat(F.regexp_extract(value, f"^{_TITLE}", 0), name)).otherwise(
            made(value))

    matches = F.col("__found")
    pieces = F.zip_with(F.split(text, F.col("__pattern"), -1), F.transform(matches, rewritten),
                        lambda gap, made: F.concat(gap, F.coalesce(made, F.lit(""))))
    changed = F.when(F.size(matches) > 0, F.array_join(pieces, "")).otherwise(text)
    columns = [changed.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    if count_col:
        columns.append(F.coalesce(F.array_size(matches), F.lit(0)).alias(count_col))
    return docs_out.select(*columns)


def documents_with_surrogates(spark: SparkSession, base_dir: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return replace_personal_data(docs, key, count_col="n_replaced")
