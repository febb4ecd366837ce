"""Replacing personal data and secrets in texts by keyed surrogates.

Every entity gets a made-up value of its own kind: the same script, letter
cases, digits and separators, a valid check digit for card numbers, a given
name of the same gender.  The value comes from a keyed hash of the entity, so
an entity reads alike wherever it stands, however it is written.  Surrogates of
different entities that collide are drawn again until all are distinct.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerflow.session import stored

# what stands before a secret: a telling name with its separator and quotes, or the scheme of an authorisation header
SCHEME = r"(?i:(?:bearer|basic)\s{1,2})"
LABEL = (r"(?i:token|passw(?:or)?d|passphrase|pwd|secret|credentials?|(?:api|access|account|auth|private|encryption)[_-]?key)"
         r"(?:[_-]\w{1,40}|[A-Z]\w{0,40}|s?\d{0,3})(?:\\?[\x22'])?\s{0,2}(?::=|=>|[=:])\s{0,2}")
# keys that are known by how they begin
PREFIX = (r"(?:(?:AKIA|ASIA)(?=[A-Z0-9]{16}\b)|(?:gh[opsur]_|github_pat_|glpat-|xox[abeoprs]-|[sr]k_(?:live|test)_|sk-|npm_|hf_)(?=[\w-]{16})"
          r"|AIza(?=[\w-]{35})|eyJ(?=[\w-]{8,}\.[\w-]{8,}))")
PEM = r"[A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
TITLE = (r"(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Madam|Herr|Frau|Señor|Señora|Sr|Sra|Monsieur|Madame|Mme|Signor|Signora|"
         r"Господин|Госпожа)\.? ")
WOMEN = ("Alice Amanda Amy Andrea Angela Anna Anne Barbara Betty Carol Caroline Catherine Christine Claudia Deborah Diana Donna Dorothy "
         "Elena Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabella Jane Janet Jennifer Jessica Joan Julia Julie Karen Kate "
         "Katherine Laura Linda Lisa Lucy Margaret Maria Marie Martha Mary Melissa Michelle Monika Nancy Natalia Nicole Olga Olivia "
         "Pamela Patricia Rachel Rebecca Ruth Samantha Sandra Sara Sarah Sharon Sofia Sophie Stephanie Susan Teresa Ursula "
         "Анна Вера Екатерина Елена Ирина Людмила Мария Наталья Нина Ольга Светлана Татьяна").split()
MEN = ("Adam Ahmed Alan Albert Alexander Ali Andreas Andrew Anthony Antonio Arthur Benjamin Bernard Brian Carlos Charles Christopher "
       "Daniel David Dennis Donald Douglas Edward Eric Ferdinand Francisco Frank Franz Fred Gary George Gregory Hans Harry Heinrich "
       "Henry Ivan Jack Jacob James Jason Jean Jeffrey Jerry Joe John Jonathan Jorge José Joseph Joshua Juan Justin Karl Kenneth Kevin "
       "Klaus Larry Luis Marco Martin Matthew Michael Miguel Mohammed Muhammad Nicholas Oliver Oscar Otto Patrick Paul Pedro Peter "
       "Philip Pierre Ralph Raymond Richard Robert Roger Ronald Ryan Samuel Scott Simon Stefan Stephen Steven Thomas Timothy Victor "
       "Walter William Wolfgang Александр Алексей Андрей Виктор Владимир Дмитрий Иван Максим Михаил Николай Олег Павел Сергей").split()
SURNAME = r"(?: \p{Lu}\.){0,2} \p{Lu}[\p{L}'’-]+"
HEX4, V6_END = "[0-9A-Fa-f]{1,4}", r"(?![\w:]|\.\d)"
KINDS = {  # in the order in which they are tried
    "private key": rf"-----BEGIN {PEM}(?:[\s\S]{{0,20000}}?-----END {PEM}|(?:(?:\s|\\n){{0,4}}[\w+/=]{{16,}}+)*+)",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": rf"{LABEL}(?:\x22{SCHEME}?[^\x22\n]{{4,500}}+(?=\x22|\z)|'{SCHEME}?[^'\n]{{4,500}}+(?='|\z)|(?:\\?[\x22'])?{SCHEME}?[^\s\x22'<>,;&(){{}}\[\]\\]{{6,}}+)"
              rf"|\b{SCHEME}(?=\S{{0,200}}\d)[\w/+.~=-]{{16,}}+|(?<![\w/+-]){PREFIX}[\w.-]+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?=[A-Fa-f:]{{0,38}}\d)(?:(?:{HEX4}:){{7}}{HEX4}|(?:{HEX4}:){{1,6}}(?::{HEX4}){{1,6}}|(?:{HEX4}:){{1,7}}:|:(?::{HEX4}){{1,7}}){V6_END}",
    "social security number": r"(?<![\d.+-])(?<!\d )(?!000|666|9)(?:\d{3}-\d{2}-\d{4}|\d{3} \d{2} \d{4})(?![.-]?\d| \d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\.?\d)|(?<![\d.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\.?\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d.])(?:\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?!\.?\d)",
    "name": rf"\b(?:{TITLE}\p{{Lu}}[\p{{L}}'’-]+(?:{SURNAME})?|(?:{'|'.join(WOMEN + MEN)}){SURNAME})",
}
FIRST = rf"^(?:{TITLE})?([^ ]+) "  # the given name of a found name that has one
ENTITY = "|".join(f"(?:{p})" for p in KINDS.values())
# every entity has one of these characters or two capitalised words, and many texts have neither: a quick test before the full pattern
HINTS = r"[0-9@=:]|\p{Lu}[\p{L}'’-]*+\.? \p{Lu}|(?i:bearer|basic) |-----BEGIN|eyJ|AKIA|ASIA|AIza|[a-z]{2}[_-]"
HEAD = rf"^(?:{LABEL}(?:\\?[\x22'])?{SCHEME}?|{SCHEME})?"  # the part of a found secret before its value
GIVEN = {  # script and gender -> given names
    "latin male": ["Adam", "Daniel", "David", "Martin", "Oscar", "Robert", "Simon", "Victor"],
    "latin female": ["Anna", "Clara", "Diana", "Emma", "Julia", "Laura", "Maria", "Nina"],
    "cyrillic male": ["Андрей", "Виктор", "Иван", "Максим", "Олег", "Павел"],
    "cyrillic female": ["Анна", "Вера", "Ирина", "Мария", "Нина", "Ольга"],
}
HEX = "0123456789abcdef"


def kind_of(value: Column) -> Column:
    """The kind of a found entity; a card's number without a valid check digit is that of an account."""
    kinds = F.lit("secret")
    for kind, pattern in reversed(KINDS.items()):
        kinds = F.when(value.rlike(f"^(?:{pattern})$"), kind).otherwise(kinds)
    valid = F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    return F.when((kinds == "card") & ~valid, "account").otherwise(kinds)


def full_address(value: Column) -> Column:
    """An IPv6 address with all eight groups and without leading zeros."""
    def groups(part: Column) -> Column:
        return F.filter(F.split(part, ":"), lambda group: group != "")

    left = groups(F.substring_index(value, "::", 1))
    right = F.when(value.contains("::"), groups(F.substring_index(value, "::", -1))).otherwise(F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(left) - F.size(right), F.lit(0)))
    return F.array_join(F.transform(F.concat(left, zeros, right), lambda group: F.regexp_replace(group, "^0+(?=.)", "")), ":")


def identity(kind: Column, value: Column) -> Column:
    """What makes two spellings the same entity: the digits of a number, a secret's value, a surname.

    Surnames are entities so that short forms match; a person is one by given name and surname.
    """
    return (F.when(kind.isin("phone", "card", "account", "social security number"), F.regexp_replace(value, r"\D", ""))
            .when(kind == "secret", F.regexp_replace(value, HEAD, ""))
            .when(kind == "private key", F.regexp_replace(value, r"\s|\\\\n", ""))
            .when(kind == "ipv6", full_address(F.lower(value)))
            .when(kind == "iban", F.regexp_replace(value, " ", ""))
            .when(kind == "name", F.lower(F.regexp_extract(value, r"[^ ]+$", 0))).otherwise(F.lower(value)))


def surrogate(key: str, kind: Column, value: Column, entity: Column, attempt: Column) -> Column:
    """The replacement of ``value``, a spelling of ``entity``; each attempt gives another one.

    For a name it is the surname's alone; ``people`` describes the values of persons.
    """
    draw = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 512)
    streams = {"digit": F.translate(draw, HEX, "0123456789123456"), "hex": F.translate(draw, HEX, "abcdefabcdefabcd"),
               "latin": F.translate(draw, HEX, "abdegiklmnoprstu"), "cyrillic": F.translate(draw, HEX, "абвгдеиклмнопрст")}

    def redrawn(text: Column) -> Column:
        """``text`` with every letter and digit drawn anew; separators stay and don't shift the draws."""
        def drawn(known: Column) -> Column:
            def one(char: Column, at: Column) -> Column:
                pick = {name: F.substring(known[name], at % 128 + 1, F.lit(1)) for name in streams}
                letter = F.when(known["is_hex"], pick["hex"]).when(char.rlike(r"\p{IsCyrillic}"), pick["cyrillic"]).otherwise(pick["latin"])
                return (F.when(char.rlike(r"\p{N}"), pick["digit"]).when(char.rlike(r"\p{Lu}"), F.upper(letter))
                        .when(char.rlike(r"\p{L}"), letter).otherwise(char))

            between = F.split(text, r"[\p{L}\p{N}]", -1)
            chars = F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""), ""), one)
            return F.array_join(F.zip_with(between, chars, lambda part, char: F.concat(part, F.coalesce(char, F.lit("")))), "")

        # what holds for the whole text is worked out once, not for every character
        known = F.struct(*[stream.alias(name) for name, stream in streams.items()], text.rlike("^[0-9a-f]+$").alias("is_hex"))
        return F.transform(F.array(known), drawn)[0]

    def kept(prefix: str) -> Column:
        """``value`` redrawn after the part that ``prefix`` matches."""
        head = F.regexp_extract(value, prefix, 0)
        return F.concat(head, redrawn(F.substring(value, F.length(head) + 1, F.length(value))))

    body = kept(r"^\d")
    body = F.substring(body, F.lit(1), F.length(body) - 1)
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                     lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(body, "[ -]", ""), d)))[0]
    octets = [F.conv(F.substring(draw, k, 2), 16, 10) for k in (1, 3, 5)]
    # private addresses first; when these run out, reserved ones, and at last any
    network = (F.when(attempt < 2, "10").when(attempt < 8, F.conv(F.concat(F.lit("f"), F.substring(draw, 7, 1)), 16, 10))
               .otherwise(F.conv(F.substring(draw, 7, 2), 16, 10)))
    words, given = F.split(value, " "), F.lit("")
    script = F.when(F.get(words, F.lit(1)).rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    letters = F.when(value.rlike(r"\p{IsCyrillic}"), streams["cyrillic"]).otherwise(streams["latin"])
    more = F.substring(letters, F.lit(101), F.greatest(attempt - 2, F.lit(0)))  # so that short names don't run out
    number = F.conv(F.substring(draw, 1, 6), 16, 10).cast("int")
    for group, names in GIVEN.items():
        others = F.filter(F.array(*map(F.lit, names)), lambda name: F.lower(name) != F.lower(F.get(words, F.lit(1))))
        given = F.when(F.concat_ws(" ", script, words[0]) == group, F.get(others, number % F.size(others))).otherwise(given)
    return (F.when(kind == "email", F.concat(redrawn(F.substring_index(value, "@", 1)), F.lit("@mail-"),
                                             F.substring(streams["latin"], 101, 6), F.lit(".example")))
            .when(kind == "ip", F.concat_ws(".", network, *octets))
            .when(kind == "ipv6", F.concat(F.lit("2001:db8:"), F.array_join(F.array(*[F.substring(draw, k, 4) for k in range(1, 25, 4)]), ":")))
            .when(kind == "secret", F.when(F.length(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")) >= 6, kept(f"{HEAD}{PREFIX}?"))
                  .otherwise(F.concat(F.regexp_extract(value, HEAD, 0), F.substring(streams["latin"], 1, 12))))
            .when(kind == "private key", F.concat_ws("\n", F.regexp_extract(value, f"^-----BEGIN {PEM}", 0), F.substring(draw, 1, 64),
                                                     F.substring(draw, 65, 64), F.regexp_replace(
                                                         F.regexp_extract(value, f"^-----BEGIN {PEM}", 0), "BEGIN", "END")))
            .when(kind == "phone", kept(r"^(?:\+\d{1,3}(?=[ .(-]))?"))
            .when(kind == "iban", kept("^[A-Z]{2}"))
            .when(kind == "card", F.concat(body, check)).when(kind.isin("account", "social security number"), redrawn(value))
            .when(kind == "name", F.concat(redrawn(words[F.size(words) - 1]), more))
            .when(kind == "person", F.concat(given, more, F.lit(" "), F.get(words, F.lit(2)))))


def people(named: DataFrame, key: str) -> DataFrame:
    """``person, given``: the surrogate of each person's given name, so that no two persons share a whole name.

    ``named`` has ``person, value, new``: both names, a spelling and the surname's surrogate.
    """
    first = F.regexp_extract("value", FIRST, 1)
    woman = F.col("value").rlike("^(?:Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Mme|Signora|Госпожа)") | first.isin(WOMEN)
    known = stored(named.where("person is not null").select(
        F.lit("person").alias("kind"), F.col("person").alias("entity"),
        F.concat_ws(" ", F.when(woman, "female").otherwise("male"), first, "new").alias("value"))
        .groupBy("kind", "entity").agg(F.min("value").alias("value")), "people")
    made = surrogate(key, F.col("kind"), F.col("value"), F.col("entity"), F.col("attempt"))
    return known.join(assign(known, key), ["kind", "entity"]).select(F.col("entity").alias("person"),
                                                                    F.substring_index(made, " ", 1).alias("given"))


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, attempt``: the draw of each entity (``kind, entity, value``) that no other entity shares.

    A surrogate must also differ from every entity of the texts.  Entities that
    lose a collision draw again; the others keep what they have.
    """
    entities = stored(entities, "entities")
    settled, waiting, attempt = None, entities, 0
    while True:
        made = surrogate(key, F.col("kind"), F.col("value"), F.col("entity"), F.lit(attempt))
        drawn = waiting.withColumn("new", identity(F.col("kind"), made))
        taken = entities.select("kind", F.col("entity").alias("new"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "new"))
        first = drawn.join(taken.distinct(), ["kind", "new"], "left_anti").groupBy("kind", "new").agg(F.min("entity").alias("entity"))
        won = first.withColumn("attempt", F.lit(attempt))
        settled = stored(won if settled is None else settled.unionByName(won), "surrogates")
        waiting = entities.join(settled, ["kind", "entity"], "left_anti")
        if waiting.isEmpty():
            return settled.select("kind", "entity", "attempt")
        attempt += 1


def replace_private_data(docs: DataFrame, key: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts with surrogates in place of personal data and secrets.

    Returns ``doc_id, text, n_replaced``, one row per input row.  Texts without
    entities stay as they are, null and empty ones too.  Equal keys give equal
    surrogates; without a key each run draws its own.  Other columns are
    ignored.

    People are found by a title or a common given name before the surname.
    Other names, postal addresses and dates of birth stay in the text.
    """
    key = key or secrets.token_hex(16)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    has = F.coalesce(F.col("text").rlike(HINTS), F.lit(False))
    marked = stored(rows.where(has).withColumn("found", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
                    .withColumn("digest", F.sha2("text", 256)), "marked")
    values = (marked.select("digest", F.explode(F.array_distinct("found")).alias("value")).distinct()
              .withColumn("kind", kind_of(F.col("value")))
              .withColumn("entity", identity(F.col("kind"), F.col("value"))))
    draws = assign(values.groupBy("kind", "entity").agg(F.min("value").alias("value")), key)
    new = surrogate(key, F.col("kind"), F.col("value"), F.col("entity"), F.col("attempt"))
    first = F.regexp_extract("value", FIRST, 1)
    title = F.regexp_extract("value", f"^{TITLE}", 0)
    person = F.when((F.col("kind") == "name") & (F.regexp_replace("value", f"^{TITLE}", "").contains(" ")),
                    F.concat_ws(" ", F.lower(first), "entity"))
    drawn = stored(values.join(draws, ["kind", "entity"]).withColumn("new", new).withColumn("person", person), "drawn")
    whole = F.when(F.col("kind") == "name", F.concat(title, F.coalesce(F.concat("given", F.lit(" ")), F.lit("")), "new")).otherwise(F.col("new"))
    by_text = (drawn.join(people(drawn, key), "person", "left").withColumn("new", whole)
               .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("new")))
    between = F.split("text", ENTITY, -1)
    put = F.transform("found", lambda value: F.coalesce(F.col("new")[value], value))
    text = F.array_join(F.zip_with(between, put, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    replaced = F.size(F.filter("found", lambda value: F.col("new")[value].isNotNull()))
    changed = (marked.join(by_text, "digest", "left")
               .select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(text).alias("text"),
                       F.when(F.col("new").isNull(), 0).otherwise(replaced).cast("int").alias("n_replaced")))
    return rows.where(~has).withColumn("n_replaced", F.lit(0)).unionByName(changed)
