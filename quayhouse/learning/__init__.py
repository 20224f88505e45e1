"""ML models on the tick history: bad tick detection, turnover forecasting and coin clustering."""
