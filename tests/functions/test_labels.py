from layover.functions import labels


def test_title_case_capitalises_only_after_a_space(evaluate):
    expected = {
        "ELM MILLS STATION": "Elm Mills Station",
        "ST. OAK-WEST (UP)": "St. Oak-west (up)",
        "O'ASH/KING": "O'ash/king",
        " élm  éND\tNORTH ": " Élm  Énd\tnorth ",
        "ﬁeld st": "Field St",
        "": "",
        None: None,
    }
    assert evaluate(labels.title_case, expected) == expected


def test_with_region_appends_suffix_unless_null(evaluate):
    expected = {"Elm": "Elm, Toronto", "": ", Toronto", None: None}
    assert evaluate(labels.with_region, expected) == expected


def test_line_name_maps_only_exact_codes(evaluate):
    expected = {
        "YU": "Yonge-University (YU)",
        "BD": "Bloor-Danforth (BD)",
        "SRT": "Scarborough (SRT)",
        "SHP": "Sheppard (SHP)",
        **{code: code for code in ["yu", "YU/BD", "YU ", None]},
    }
    assert evaluate(labels.line_name, expected) == expected


def test_heading_normalises_direction_variants(evaluate):
    expected = {"n/b": "N", " S ": "S", "EB": "E", "w": "W", "b w": "B"}
    expected |= dict.fromkeys(["BB", "north", "N\t", "", None], "unknown")
    assert evaluate(labels.heading, expected) == expected


def test_delay_band_bounds_are_inclusive(evaluate):
    expected = {0: "0", 1: "1-9", 9: "1-9", 10: "10-29", 29: "10-29", 30: "30+"}
    expected |= {-1: "unknown", None: "unknown"}
    assert evaluate(labels.delay_band, expected) == expected
