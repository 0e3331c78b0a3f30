"""Models trained on sales data: forecasts, scores, segments and recommendations."""
