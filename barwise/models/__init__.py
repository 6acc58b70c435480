"""Statistical and ML models: factors, allocation, clustering, forecasting and LLM commentary."""
