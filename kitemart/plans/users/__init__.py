"""User, purchase and event-log reports."""
