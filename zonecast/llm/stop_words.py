"""Stop words for English, French, German and Spanish."""

STOP_WORDS_BY_LANGUAGE = {
    "en": """a an and are as at be but by for from had has have he i in is it its not of on or she
        that the their they this to was we were which will with you""",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous on ou par pas
        plus pour que qui se son sont sur un une vous""",
    "de": """als am auch auf aus bei das dem den der des die ein eine er es für im in ist mit nach
        nicht sich sie sind und von war wie wird zu""",
    "es": """al como con de del el en es la las lo los más no o para pero por que se su sus un una
        y""",
}

STOP_WORDS = frozenset(
    word for words in STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)
