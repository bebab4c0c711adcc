"""Machine learning models: MCC imputation, segmentation, risk scoring, forecasting and recommendations."""
