"""Machine learning jobs that train on historical data. Each saves its model or output as tables."""
