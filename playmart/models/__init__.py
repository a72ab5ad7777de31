"""Models trained on listening data: recommendations, segmentation, propensity scoring and forecasting."""
