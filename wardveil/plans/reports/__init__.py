"""Sales, purchasing, invoicing and stock reports, and the dashboards built from them."""
