"""Stop words: the most common function words in English, German, French and Spanish."""

STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its
    not of on or she so that the their there they this to us was we were which will with would you

    aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    in ist mit nach nicht oder sich sie sind um und von war wie wir wird zu zum

    à au aux avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas plus
    pour que qui sa se son sont sur un une vous

    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus
    un una y
    """.split())
