"""PII entity types and the labeling functions that vote on candidate spans.

Each candidate has the columns `kind`, `value`, `before` and `after`.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve.llm.spans import any_of

# Gazetteers: common names from many countries, and words that are not names.
GIVEN_NAMES = """
    Abdul Adam Ahmed Aisha Akira Alejandro Alexander Alexei Ali Alice Amanda Amina Amit Amy Ana
    Ananya Andrea Andreas Andrew Angela Anil Anna Anne Anthony Antonio Arjun Ashley Barbara Benjamin
    Brian Camille Carlos Carmen Catherine Charles Charlotte Chinedu Chloe Christine Christopher
    Claire Daniel David Deepak Diego Dmitri Edward Elena Elizabeth Emily Emma Eric Eva Fatima
    Fernando Francesca Francisco François Gabriel George Giovanni Giulia Giuseppe Hannah Hans Hassan
    Helen Henry Hiroshi Ibrahim Ingrid Irina Isabel Ivan Jacob Jacques James Jane Jason Javier Jean
    Jennifer Jessica Jing John Jonathan Jorge Jose Joseph Joshua José João Juan Julia Jürgen Karen
    Katarzyna Kenji Kevin Klaus Kwame Lars Laura Leila Linda Lisa Louis Luca Lucas Lucía Luis Manuel
    Marco Margaret Maria Marie Mark Mary María Matthew Mehmet Mei Melissa Michael Michelle Miguel
    Mohammed Muhammad Nancy Natalia Neha Ngozi Nicolas Nicole Noah Olga Oliver Olivia Omar Pablo
    Patricia Patrick Paul Pedro Peter Pierre Piotr Pooja Priya Rachel Rahul Raj Rajesh Ravi Rebecca
    Richard Robert Ryan Samuel Sandra Sanjay Sara Sarah Sergei Sofia Sophie Stefan Stephanie Stephen
    Steven Susan Takashi Thomas Ursula Vladimir Wei William Wolfgang Yuki Yusuf Zainab
""".split()
FAMILY_NAMES = """
    Adams Ahmad Allen Alvarez Anderson Baker Bauer Becker Bernard Bianchi Brown Campbell Carter Chan
    Chen Choi Clark Cohen Collins Costa Cruz Davies Davis Demir Diallo Diaz Doe Dubois Dupont Durand
    Díaz Edwards Evans Fernandez Fernández Ferreira Fischer Flores Garcia García Gomez Gonzalez
    González Gupta Gómez Harris Hernandez Hernández Huang Hughes Hussain Ito Ivanov Iyer Jackson
    Johnson Jones Joshi Kaur Kelly Khan Kim Kobayashi Koch Kumar Laurent Lee Lefebvre Leroy Lewis Li
    Liu Lopez López Martin Martinez Martínez Mehta Mensah Meyer Miller Mitchell Moore Morales Moreau
    Morris Murphy Müller Nair Nakamura Nelson Nguyen Novak Nowak Okafor Oliveira Ortiz Parker Patel
    Pereira Perez Petrov Pham Phillips Pérez Rahman Ramirez Rao Reddy Reyes Richter Rivera Roberts
    Robinson Rodriguez Rodríguez Rogers Rossi Ruiz Russo Sanchez Santos Sato Schmidt Schneider
    Schulz Scott Shah Sharma Silva Singh Smith Souza Stewart Sullivan Suzuki Sánchez Takahashi
    Tanaka Taylor Thompson Torres Tran Turner Verma Wagner Walker Wang Watanabe Weber Williams
    Wilson Wong Wright Wu Yamamoto Yang Yilmaz Zhang Zhao Zhou
""".split()
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Calle Court Drive Lane Road Rd Rue Street St Way".split()
)
# Lowercase particles in person and street names.
PARTICLES = "al bin da de del della den der des di dos du el la las le los ter van von zu".split()
INSTITUTION_WORDS = """
    Airport Bank City College Commons Company Corporation County Foundation Hospital Hotel Inc
    Institute License Ltd Museum Public Reserved School Software States University
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton web yahoo".split()
TITLES = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
LEADING_WORDS = (
    "Ask By Call Contact Dear Email From Hello Hi Meet Thanks The To With".split()
)

# Patterns for a whole name token (e.g. Ada, McDonald, O'Brien, Jean-Luc) and each following token.
_NAME = r"(?:[ODdl]['’])?+(?:\p{Lu}[\p{Ll}\p{M}]++(?:-(?=\p{Lu}\p{Ll}))?+)++(?![\p{L}\p{N}_])"
_NEXT_NAME = rf"(?:(?: {any_of(PARTICLES)}(?= )){{0,3}}+ {_NAME})"
_CAPITALIZED_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{M}\p{N}_]|\p{L}-)"
# Family name prefixes and suffixes from many languages, since no gazetteer can list every name.
_FAMILY_NAME_AFFIX = (
    r"(?<!\p{L})(?:Ma?c|O['’])\p{Lu}"
    r"|(?:sson|[lnr]sen|[sw]sk[ia]|wicz|vich|vić|enko|escu|oğlu|poulos|shvili|mann)$"
)
# Street patterns. The house number comes first in French, and last in German and Spanish.
_FRENCH_STREET = "(?:rue|avenue|boulevard|impasse|allée|chemin|quai|place)"
_GERMAN_STREET = (
    r"(?:[Ss]tra(?:ß|ss)e|[Ss]tr\.|[Ww]eg|[Gg]asse|[Aa]llee|[Pp]latz|[Dd]amm)"
)
_SPANISH_STREET = "(?:Calle|Avenida|Plaza|Paseo|Carrera)"
_HOUSE_NUMBER = r"[0-9]{1,5}+[a-zA-Z]?+(?![\p{L}\p{N}])"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class EntityType(NamedTuple):
    """Regexes for a PII type: its `pattern`, a text prefilter (`needs`) and preceding keywords (`cue`)."""

    pattern: str
    needs: str
    cue: str


# Valid matches of these entity types are always reported. Quantifiers are possessive and matches
# cannot start mid-run. This does not change the results, but keeps matching linear and avoids stack
# overflows on long character runs.
BASE_ENTITY_TYPES = {
    "email": EntityType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "e-?mail|write to|correo|courriel",
    ),
    "ip": EntityType(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", "ip|host|client|login from"
    ),
    "card": EntityType(
        r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", "card|visa|mastercard|carte|karte|tarjeta"
    ),
    "phone": EntityType(
        r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", r"call|phone|mobile|fax|t[eé]l\p{L}*"
    ),
}
# Matches of these entity types are reported only if the classifier accepts them.
LEARNED_ENTITY_TYPES = {
    "landline": EntityType(
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        "[0-9]",
        BASE_ENTITY_TYPES["phone"].cue,
    ),
    "ssn": EntityType(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]",
        "ssn|social security",
    ),
    "iban": EntityType(
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
        "iban|account|compte|cuenta|konto",
    ),
    "birthdate": EntityType(
        r"(?<![0-9./-])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9]|[./-][0-9])",
        "[0-9]",
        "born|birth|birthday|dob|geboren|nacimiento|naissance",
    ),
    "address": EntityType(
        rf"(?=[0-9])(?<![\w.-]){_HOUSE_NUMBER}"
        rf"(?:(?: {_NAME}){{2,}}+|(?: bis)?,? {_FRENCH_STREET}{_NEXT_NAME}++)"
        rf"|{_CAPITALIZED_WORD_START}(?:{_SPANISH_STREET}{_NEXT_NAME}++,?"
        rf"|[\p{{L}}-]+?(?:er )?{_GERMAN_STREET}) {_HOUSE_NUMBER}",
        "[0-9]",
        "address|adresse|dirección|lives?|wohnt|habite|ship to",
    ),
    "person": EntityType(
        rf"{_CAPITALIZED_WORD_START}(?!{any_of(LEADING_WORDS + TITLES)}(?!\p{{L}}))"
        rf"(?:{_NAME}{_NEXT_NAME}++|(?<=\b{any_of(TITLES)}\.? ){_NAME})",
        " ",
        "name is|named|signed|patient|customer|dear|sincerely|regards",
    ),
}
ENTITY_TYPES = BASE_ENTITY_TYPES | LEARNED_ENTITY_TYPES


def is_valid() -> Column:
    """Return whether a candidate passes format validation, or null if its type has no validator."""
    value = F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _case_by_entity_type(
        email=F.lit(True),
        ip=value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        card=F.length(digits).between(16, 19) & _passes_luhn(digits),
        phone=F.length(digits).between(8, 15),
        ssn=value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        iban=_passes_mod_97(F.regexp_replace(value, " ", "")),
    )


def build_labelers() -> dict[str, Column]:
    """Build each labeler's vote: 1 for PII, -1 for not, 0 to abstain. Requires the `valid` column."""
    kind = F.col("kind")
    value = F.col("value")
    before = F.col("before")
    is_person = kind == "person"

    def contains_any(words: list[str]) -> Column:
        return value.rlike(rf"(?<!\p{{L}}){any_of(words)}(?!\p{{L}})")

    def is_preceded_by(pattern: str, max_gap_words: int) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{pattern})(?:\W+\w+){{0,{max_gap_words}}}\W+\z"
        )

    has_cue = _case_by_entity_type(
        **{
            name: is_preceded_by(entity.cue, 2 * (name != "person"))
            for name, entity in ENTITY_TYPES.items()
        }
    )
    has_title = is_person & before.rlike(rf"(?<!\p{{L}}){any_of(TITLES)}\.? \z")
    has_given_name = is_person & contains_any(GIVEN_NAMES)
    has_family_name = is_person & contains_any(FAMILY_NAMES)
    has_name_affix = is_person & value.rlike(_FAMILY_NAME_AFFIX)
    has_intl_street = value.rlike(
        f" {_FRENCH_STREET} |{_GERMAN_STREET} [0-9]|^{_SPANISH_STREET} "
    )
    has_street = (kind == "address") & (contains_any(STREET_WORDS) | has_intl_street)
    has_phone_format = (kind == "landline") & value.rlike(
        r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$"
    )
    has_name_evidence = has_title | has_given_name | has_family_name | has_name_affix
    has_evidence = (
        has_cue
        | has_name_evidence
        | has_street
        | has_phone_format
        | F.col("valid").isNotNull()
    )

    pattern_labelers = {
        "form": _vote(F.col("valid"), 1) + _vote(~F.col("valid"), -1),
        "dialling_format": _vote(has_phone_format, 1),
        "family_name_form": _vote(has_name_affix, 1),
        "repetition": _vote(
            value.rlike(r"^(\p{L}+) \1(?: |$)|^\D*+(\d)(?:\D*+\2)++$"), -1
        ),
    }
    gazetteer_labelers = {
        "given_name": _vote(has_given_name, 1),
        "family_name": _vote(has_family_name, 1),
        "street_word": _vote(has_street, 1),
        "mail_provider": _vote(value.rlike(rf"@{any_of(MAIL_PROVIDERS)}\."), 1),
        "not_a_name": _vote(
            is_person & contains_any(INSTITUTION_WORDS + STREET_WORDS), -1
        ),
    }
    context_labelers = {
        "cue": _vote(has_cue | has_title, 1),
        "possessive": _vote(~is_person & is_preceded_by("my|his|her|their|your", 3), 1),
        "impersonal": _vote(
            is_preceded_by("version|order|invoice|isbn|serial|released?|sku", 1), -1
        ),
        "unsupported": _vote(~has_evidence, -1),
    }
    return pattern_labelers | gazetteer_labelers | context_labelers


def _vote(condition: Column, vote: int) -> Column:
    return F.when(condition, vote).otherwise(0)


def _case_by_entity_type(**choices: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in choices.items())
    )


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    return F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
