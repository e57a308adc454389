"""Multi-channel retail profitability analytics on Spark.

Load and profile messy order exports, clean them to one row per order, join them
to product, channel and date dimensions, and compute revenue, margins, return
rates, discount impact, growth, seasonality and the price a fee-charging channel
needs to match the margin of a direct sale, as composable DataFrame functions.
"""

__version__ = "0.1.0"
