"""Read-only reports that explain what a build keeps, drops and publishes."""
