"""Dashboard data layer: filters, KPIs, charts per saved selection and file uploads."""
