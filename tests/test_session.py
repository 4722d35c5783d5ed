"""Check that library defaults never override the user's Spark session configuration."""

from tillbook.session import default_setting, apply_runtime_settings

CONFIG_KEY = "spark.sql.files.openCostInBytes"


def test_runtime_settings_preserve_existing_config(spark, setting):
    setting("spark.sql.caseSensitive", "false")
    assert apply_runtime_settings(spark).conf.get("spark.sql.caseSensitive") == "false"


def test_default_setting_preserves_existing_value_and_resets_on_exit(spark):
    with default_setting(spark, CONFIG_KEY, "1"):
        with default_setting(spark, CONFIG_KEY, "2"):
            assert spark.conf.get(CONFIG_KEY) == "1"
        assert spark.conf.get(CONFIG_KEY) == "1"
    assert spark.conf.get(CONFIG_KEY, None) is None
