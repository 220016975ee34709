from tests.helpers import assert_same, duck
from tickline.plans import screens


def test_steady_growth_screen_matches_sql(spark, sf001):
    df = screens.steady_growth_screen(spark, sf001)
    assert_same(df, duck(sf001), screens.STEADY_GROWTH_SCREEN_SQL)


def test_steady_growth_screen_odd_rows(spark, odd_dir):
    df = screens.steady_growth_screen(spark, odd_dir)
    assert_same(df, duck(odd_dir), screens.STEADY_GROWTH_SCREEN_SQL)
