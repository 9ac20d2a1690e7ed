"""Static lookup files shipped with the package."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Weight of each forecast category in the weighted pipeline.
FORECAST_CATEGORY_WEIGHTS = str(_HERE / "forecast_category_weights.csv")
