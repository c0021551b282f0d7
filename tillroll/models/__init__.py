"""Machine learning models for sales forecasting and customer segmentation."""
