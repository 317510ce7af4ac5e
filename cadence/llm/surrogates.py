"""Replaces personal data in texts by made-up data of the same kind, the same way everywhere.

Only column functions are used, so everything runs inside Spark's own operators.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.batches import stored
from cadence.session import shared_dir

#: Given names by script and gender; each is replaced by another of its list.
NAMES = {
    "latin female": """Anna Maria Emma Laura Julia Clara Elena Sophie Alice Camille Ingrid Lucía Carmen Charlotte Hannah Isabel
        Abigail Adriana Agnes Alexandra Alicia Amanda Amelia Amy Ana Andrea Angela Anja Anne Annette Astrid Barbara Beatriz Birgit Brenda Carla
        Carol Caroline Catherine Cecilia Chantal Chloé Christina Christine Claire Claudia Cristina Cynthia Deborah Denise Diana Donna Dorothy
        Edith Eleanor Elisabeth Elizabeth Emily Erika Esther Eva Evelyn Fatima Fernanda Fiona Francesca Franziska Gabriela Giulia Gloria Greta
        Heather Heike Heidi Helen Helga Inès Irene Jacqueline Jane Janet Jennifer Jessica Joan Johanna Josephine Judith Julie Karen Karin Kate
        Katharina Kathleen Kimberly Kirsten Léa Linda Lisa Louise Lucy Magdalena Manon Margaret Margarita Marie Marta Martha Martina Mary Megan
        Melissa Michelle Monica Monika Nadia Nancy Natalie Nicole Nina Olivia Pamela Patricia Paula Petra Pilar Rachel Rebecca Renate Rosa Ruth
        Sabine Samantha Sandra Sara Sarah Silvia Simone Sofia Stephanie Susan Susanne Teresa Theresa Ursula Valentina Vanessa Victoria Virginia Yvonne""".split(),
    "latin male": """Peter Thomas Daniel David Lukas Pablo Hugo Martin Felix Antoine Carlos Jürgen Robert William Henry Oliver
        Aaron Adam Adrian Ahmed Alan Albert Alejandro Alexander Alfred Ali Álvaro Andreas Andrew Anthony Antonio Arthur Benjamin Bernard Bernd
        Brandon Brian Bruce Bruno Charles Christoph Christopher Claude Craig Dennis Diego Dieter Dirk Donald Douglas Edward Emil Enrique Eric
        Erik Ernst Étienne Fernando Florian François Francisco Franz Frederick Friedrich Gary Georg George Gerald Gerhard Giovanni Giuseppe
        Gregory Guillaume Günter Gustav Hans Harold Harry Heinrich Helmut Horst Ivan Jacob Jacques Jakob James Jan Jason Javier Jeffrey Jeremy
        Joachim Johann Johannes John Jonas Jonathan Jorge José Joseph Joshua Juan Justin Karl Keith Kenneth Kevin Klaus Kurt Larry Lars Laurent
        Lawrence Leon Louis Luca Ludwig Luis Manuel Marcel Marco Marcus Mario Markus Matthew Matthias Michael Michel Miguel Mohammed Nathan
        Nicholas Nicolas Nikolaus Olivier Oscar Otto Pascal Patrick Paul Pedro Philip Philippe Pierre Rafael Ralph Raymond Richard Roberto Roger
        Ronald Rudolf Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Sven Terry Theodor Timothy Tobias Ulrich Uwe Vincent
        Walter Werner Wolfgang Xavier Yves""".split(),
    "cyrillic female": """Анна Мария Елена Ольга Ирина Наталья Татьяна Светлана Александра Алина Алла Анастасия Валентина Валерия Варвара Вероника
        Виктория Галина Дарья Евгения Екатерина Елизавета Зинаида Инна Ксения Лариса Лидия Людмила Маргарита Марина Нина Оксана Полина Раиса Тамара Юлия""".split(),
    "cyrillic male": """Иван Пётр Алексей Дмитрий Сергей Николай Михаил Андрей Александр Анатолий Антон Аркадий Артём Борис Вадим Валерий Василий
        Виктор Виталий Владимир Вячеслав Геннадий Георгий Григорий Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Никита Олег Павел
        Роман Семён Степан Фёдор Юрий Яков""".split(),
}
#: Given names that are words too: they count only before a capitalised word.
_WORD_NAMES = "Bill Christian Dean Faith Frank Grace Grant Hope Jack Jordan Joy Mark Ray Rose Will Вера Любовь Надежда".split()
_TITLES = "Mr Mrs Ms Miss Dr Prof Professor Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Signor Signora Господин Госпожа господин госпожа".split()
_GREETINGS = "Dear Hello Hi Hey Hallo Liebe Lieber Bonjour Cher Chère Hola Querido Querida Estimado Estimada Привет Дорогой Дорогая Уважаемый Уважаемая".split()
#: Capitalised words that are no part of a name.
_NO_NAMES = """A All Also An And Are Are As At But By Can Colleague Colleagues Customer Customers Did Does Everybody Everyone For Friend Friends From Had Has He
    Her His How I If In Is It Ladies Madam Madame Mesdames Messieurs My Not Of On Or Our She Sir Sirs So Students Team That The Their Then There They This To User
    Was We When Where Who Why With World You Your Und Der Die Das Ist Damen Herren Et Le La Les Est Y El Los И В На Не Он Она Это Друзья Коллеги""".split()
_PARTICLES = "van von de del della der den di da du la le dos bin ben".split()


def _one_of(words: list[str]) -> str:
    """A pattern for any of words in which each letter is read once, however many words there are."""
    rest: dict[str, list[str]] = {}
    for word in words:
        rest.setdefault(word[:1], []).append(word[1:])
    longer = "|".join(first + _one_of(more) for first, more in rest.items() if first)
    return f"(?:{longer}){'?' * ('' in rest)}" if longer else ""


_GIVEN = sorted({name for names in NAMES.values() for name in names})
_END = r"(?![\p{L}\p{M}])"
_CAPITALISED = rf"(?!{_one_of([*_NO_NAMES, *_TITLES])}{_END})(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{Ll}}\p{{M}}][\p{{L}}\p{{M}}]*+(?:-\p{{Lu}}[\p{{L}}\p{{M}}]++)?+"
_FAMILY = rf" (?:\p{{Lu}}\. )?(?:{_one_of(_PARTICLES)} ){{0,2}}{_CAPITALISED}"
_SHOUTED = _one_of([name.upper() for name in _GIVEN])
#: Patterns by kind, in the order in which they are tried at one place. None can backtrack over a long run.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])(?=[._%+-]*+[A-Za-z0-9])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])",
    # With the area code in brackets, as 3-3-4 digits, or with a leading 0 in pairs or after an area code.
    "national phone": r"(?<![\p{L}0-9+]|[0-9][.,-])(?=[(0-9])(?:(?:[18][ .-]?)?\([0-9]{2,5}\)[ -]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,2}|(?:[18][ .-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.| [0-9]{3}[ -])(?:[0-9]{4}|[0-9]{2}-[0-9]{2})"
    r"|0[1-9](?:[ .-][0-9]{2}){4}|0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4})(?![\p{L}0-9]|[.,-][0-9])",
    "name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}])(?:{_one_of(_GIVEN)}{_END}(?:{_FAMILY}){{0,3}}|{_one_of(_WORD_NAMES)}(?:{_FAMILY}){{1,3}}|{_SHOUTED}(?: {_SHOUTED})?"
    rf"|(?<=(?<!\p{{L}}){_one_of([*_TITLES, *_GREETINGS])}\.? ){_CAPITALISED}(?:{_FAMILY}){{0,3}}){_END}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Made-up family names are five syllables, each a consonant and a vowel of these, by script.
_SYLLABLES = {"latin": ("bdfghklmnprstvwz", "aeio"), "cyrillic": ("бвгдзклмнпрстфхш", "аеио")}
_ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя")
_LETTERS = "bcdfghjklmnpqrst"
#: A mention that makes up more than this share of all is common; there can be no more of them than its inverse.
COMMON_SHARE = 1 / 10_000


def kind_of(found: Column) -> Column:
    """The kind of an entity, from the characters that only it has."""
    is_card = F.length(F.regexp_replace(found, "[^0-9]", "")) == 16
    is_address = found.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")
    numbers = F.when(found.startswith("+"), "phone").when(is_card & ~found.contains("."), "card").when(is_address, "address").when(found.rlike("^[(0-9]"), "phone")
    return F.when(found.contains("@"), "email").otherwise(F.coalesce(numbers, F.lit("name")))


def _noise(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _number(noise: Column, at: int, digits: int) -> Column:
    return F.conv(F.substring(noise, at, digits), 16, 10).cast("long")


# Numbers ------------------------------------------------------------------------


def _mixed(key: str, kind: Column, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """(left, right), below their sizes, after keyed rounds that lead no two pairs to the same one.

    Each round adds to one half what the key makes of the other, so every step could be undone.
    """

    def turn(pair: Column, at: Column) -> Column:
        added = _number(_noise(key, kind, at.cast("string"), pair["right"].cast("string")), 1, 14)
        moved = F.pmod(pair["left"] + added, pair["left_size"])
        return F.struct(pair["right"].alias("left"), moved.alias("right"), pair["right_size"].alias("left_size"), pair["left_size"].alias("right_size"))

    start = F.struct(left.alias("left"), right.alias("right"), left_size.alias("left_size"), right_size.alias("right_size"))
    return F.aggregate(F.array(*map(F.lit, range(6))), start, turn)


def new_digits(key: str, kind: Column, digits: Column) -> Column:
    """As many digits, different for different ones."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = _mixed(key, F.concat_ws("/", kind, half, rest), F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long"), size(half), size(rest))
    return F.concat(F.lpad(pair["left"].cast("string"), half, F.lit("0")), F.lpad(pair["right"].cast("string"), rest, F.lit("0")))


def new_address(key: str, found: Column) -> Column:
    """Another IPv4 address, different for different ones."""
    part = [F.split(found, r"\.")[i].cast("long") for i in range(4)]
    pair = _mixed(key, F.lit("address"), part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536).cast("long"), F.lit(65536).cast("long"))
    return F.concat_ws(".", *(F.floor(pair[half] / 256) if high else pair[half] % 256 for half in ("left", "right") for high in (True, False)))


def spaced_like(found: Column, digits: Column) -> Column:
    """digits with the separators of the mention."""

    def step(done: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        text = F.concat(done["text"], F.when(digit, F.substring(digits, done["n"] + 1, F.lit(1))).otherwise(char))
        return F.struct(text.alias("text"), (done["n"] + digit.cast("int")).alias("n"))

    return F.aggregate(F.split(found, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), step)["text"]


# Names and addresses of mail -----------------------------------------------------


def listed_names(key: str) -> list[tuple[str, str]]:
    """(name, new) in lower case: given names and initials, each followed by the next of its list in an order that the key makes."""
    lists = [*([name.lower() for name in names] for names in NAMES.values()), *([f"{letter}." for letter in letters] for letters in _ALPHABETS)]
    new = {}
    for names in lists:
        order = sorted(dict.fromkeys(names), key=lambda name: sha256(f"{key}\x1f{name}".encode()).digest())
        new |= {name: follower for name, follower in zip(order, order[1:] + order[:1]) if name not in new}
    return list(new.items())


def made_up_name(name: Column, noise: Column) -> Column:
    """A family name in the script of name."""

    def of(script: str) -> Column:
        consonants, vowels = _SYLLABLES[script]
        place = lambda i: _number(noise, 1 + 2 * i, 2)
        pick = lambda letters, at: F.substring(F.lit(letters), (F.pmod(at, F.lit(len(letters))) + 1).cast("int"), F.lit(1))
        return F.concat(*(F.concat(pick(consonants, place(i)), pick(vowels, F.floor(place(i) / 16))) for i in range(5)))

    return F.when(name.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def made_up_mail(mail: Column, noise: Column, attempt: int) -> Column:
    """mail with new letters and digits up to its last dot, and with `attempt` letters more."""
    digits, letters = F.translate(noise, "abcdef", "012345"), F.translate(noise, "0123456789abcdef", _LETTERS)

    def step(done: Column, char: Column) -> Column:
        at = F.pmod(done["n"], F.lit(64)) + 1
        new = F.when(char.rlike("[0-9]"), F.substring(digits, at, F.lit(1))).when(char.rlike("[a-z]"), F.substring(letters, at, F.lit(1)))
        return F.struct(F.concat(done["text"], F.coalesce(new, char)).alias("text"), (done["n"] + new.isNotNull().cast("int")).alias("n"))

    ending = F.regexp_extract(mail, r"\.[^.]*$", 0)
    shape = F.concat(F.lit("x" * attempt), F.substring(mail, F.lit(1), F.length(mail) - F.length(ending)))
    return F.concat(F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("n")), step)["text"], ending)


def assign(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, new) with a different replacement for each entity, and none that is itself an entity.

    All entities take their first choice; of those that clash, all but the first
    in order of a hash try again, until none is left. Mail gets longer with each
    attempt, and there are far more made-up names than real ones, so this ends.
    """
    settled, waiting, attempt = None, entities, 0
    while settled is None or not waiting.isEmpty():
        noise = _noise(key, F.col("kind"), F.col("entity"), F.lit(str(attempt)))
        new = F.when(F.col("kind") == "email", made_up_mail(F.col("entity"), noise, attempt)).otherwise(made_up_name(F.col("entity"), noise))
        first = waiting.select("kind", "entity", new.alias("new")).groupBy("kind", "new").agg(F.min_by("entity", F.struct(F.xxhash64("entity"), "entity")).alias("entity"))
        taken = entities.select("kind", F.col("entity").alias("new"))
        taken = taken if settled is None else taken.union(settled.select("kind", "new"))
        fresh = first.join(taken, ["kind", "new"], "left_anti").select("kind", "entity", "new")
        settled = (fresh if settled is None else settled.union(fresh)).checkpoint()
        waiting = entities.join(settled, ["kind", "entity"], "left_anti").checkpoint()
        attempt += 1
    return settled


def cased_like(found: Column, new: Column) -> Column:
    """new in capitals, or with capitals first in a name, as the mention has them."""
    return F.when(found == F.upper(found), F.upper(new)).when(found.contains("@"), new).otherwise(F.initcap(new))


def replacements(mentions: DataFrame, key: str) -> DataFrame:
    """(found, new, times) for the distinct mentions (found, times)."""
    told = mentions.withColumn("kind", kind_of(F.col("found")))
    digits = F.regexp_replace("found", "[^0-9]", "")
    number = F.when(F.col("kind") == "address", new_address(key, F.col("found"))).otherwise(spaced_like(F.col("found"), new_digits(key, F.col("kind"), digits)))
    numbers = told.where(~F.col("kind").isin("email", "name")).select("found", number.alias("new"), "times")
    # Every word of a name has its own replacement, so that a person keeps it where only one name is given.
    words = F.transform(F.filter(F.split("found", " "), lambda word: ~word.isin(*_PARTICLES)), F.lower)
    parts = told.where(F.col("kind").isin("email", "name")).select("found", "times", "kind", F.posexplode(F.when(F.col("kind") == "name", words).otherwise(F.array(F.lower("found")))).alias("at", "entity"))
    listed = F.explode(F.array(*(F.struct(F.lit("name").alias("kind"), F.lit(name).alias("entity"), F.lit(new).alias("listed")) for name, new in listed_names(key))))
    given = mentions.sparkSession.range(1).select(listed.alias("pair")).select("pair.*")
    parts = parts.join(F.broadcast(given), ["kind", "entity"], "left").checkpoint()
    chosen = assign(parts.where("listed is null").select("kind", "entity").distinct().checkpoint(), key)
    known = parts.where("listed is not null").select("found", "times", "at", F.col("listed").alias("new"))
    known = known.union(parts.where("listed is null").join(chosen, ["kind", "entity"]).select("found", "times", "at", "new"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda part: part["new"]), " ")
    others = known.groupBy("found", "times").agg(joined.alias("new")).select("found", cased_like(F.col("found"), F.col("new")).alias("new"), "times")
    return numbers.union(others).checkpoint()


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """docs with personal data in the text replaced, and a column n_replaced, which takes the place of one of that name.

    Entities are e-mail addresses, international and common national phone
    numbers, IPv4 addresses, payment card numbers, and names: known given names
    with the capitalised words after them, and capitalised words after a title or
    greeting. Not found are family names on their own or in capitals, unlisted
    given names without a title, names in scripts without capitals, and national
    phone numbers without separators or in other groupings.

    One entity has one replacement in every document and every way of writing it,
    and different ones have different ones; the key decides which. Given names
    become others of their script and gender, family names made-up ones, each word
    by itself; particles such as "van" go. Numbers keep their length and
    separators; of 10**n numbers with n digits about one stays as it is. Null
    texts stay null, with none replaced. Repeated rows are treated alike.
    """
    shared_dir(docs.sparkSession)
    # The row travels in one column, so that its names cannot clash with those used here.
    found = F.coalesce(F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0)), F.array().cast("array<string>"))
    rows = stored(docs.select(F.struct(*docs.columns).alias("row"), found.alias("found")))
    mentions = rows.select(F.explode("found").alias("found")).groupBy("found").agg(F.count("*").alias("times"))
    new = replacements(mentions, key)
    common = F.col("times") > COMMON_SHARE * (new.agg(F.sum("times")).first()[0] or 0)
    text = F.col(f"row.`{text_col}`")
    private = rows.where(F.size("found") > 0).select("row", "found", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_key"))
    wanted = private.select("text_key", F.explode(F.array_distinct("found")).alias("found")).distinct()
    # Mentions that very many texts share would fill one task of a join, so theirs are sent to all tasks.
    wanted = wanted.join(F.broadcast(new.where(common).select("found", "new")), "found", "left")
    rare = wanted.where("new is null").drop("new").join(new.where(~common).select("found", "new"), "found")
    maps = wanted.where("new is not null").select("text_key", "found", "new").union(rare.select("text_key", "found", "new"))
    maps = maps.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("found", "new"))).alias("new"))
    fill = F.transform("found", lambda x: F.coalesce(F.element_at("new", x), x))
    pieces = F.zip_with(F.split("text", ANY, -1), fill, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    row = F.col("row").withField(text_col, F.array_join(pieces, "")).withField("n_replaced", F.size("found"))
    clean = rows.where(F.size("found") == 0).select(F.col("row").withField("n_replaced", F.lit(0)).alias("row"))
    return clean.union(private.join(maps, "text_key", "left").select(row.alias("row"))).select("row.*")
