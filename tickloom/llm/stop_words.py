"""Stop words for each language supported by the quality operators."""

STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that "
    "the they this to was we were which with you",
    "de": "als an auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich "
    "sie und von war wir zu",
    "es": "al como con de del el en es la las lo los más no para por que se su un una y",
    "fr": "à au avec ce dans de des du en est et il je la le les ne par pas pour que qui se sur un "
    "une",
}

STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())
