"""Stop words, whose frequency distinguishes prose from lists, tables and keyword spam."""

# The most common function words in English, French, German and Spanish.
BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she "
    "that the their they this to was we were which will with you",
    "fr": "à au avec ce dans de des du elle en est et il la le les mais ne nous par pas plus "
    "pour que qui se sont sur un une vous",
    "de": "als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich "
    "sie sind und von war wird zu",
    "es": "a al como con de del el en es la las lo los más no para pero por que se su un una y",
}

STOP_WORDS = frozenset(word for words in BY_LANGUAGE.values() for word in words.split())
