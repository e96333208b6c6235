"""Revenue, customer and product KPIs for the dashboards."""
