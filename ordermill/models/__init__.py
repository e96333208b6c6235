"""Predictive models. Each trains only on pre-cutoff data and returns predictions with actuals."""
