from tripmart.operators.star import split_location_labels

CASES = [
    ("Alpha_Hub (North)", "Alpha_Hub", "North"),
    ("Alpha ( North East )", "Alpha", "North East"),
    ("Depot", "Depot", ""),
    ("Alpha (Old) (North)", "Alpha", "Old"),
    ("Alpha (North) Gate", "Alpha", "North Gate"),
    ("Alpha (North", "Alpha", "North"),
    ("(North)", "", "North"),
    ("\tAlpha (North)", "\tAlpha", "North"),
    ("Älpha (Nörth) ", "Älpha", "Nörth"),
]


def test_split(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "label string")
    got = {(r.label, r.location_name, r.location_state) for r in split_location_labels(df).collect()}
    assert got == set(CASES)
