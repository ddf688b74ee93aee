"""Models for risk estimation, imputation, forecasting and clustering."""
