"""CRM business logic as DataFrame transformations: revenue, customer journeys and contacts."""
