"""Per-flight forecasts made two weeks before departure."""
