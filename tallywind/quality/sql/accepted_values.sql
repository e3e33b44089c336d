FROM (VALUES
    ('signup_channel', ['organic', 'paid_search', 'referral', 'partner', 'direct']),
    ('plan_id', ['free', 'basic', 'pro', 'enterprise']),
    ('event_type', ['login', 'view_dashboard', 'export_report', 'create_alert', 'billing_view']),
    ('asset_type', ['turbine', 'met_station', 'edge_gateway']),
    ('region', ['north_sea', 'irish_sea', 'channel', 'atlantic']),
    ('status', ['up', 'down']),
    ('severity', ['low', 'medium', 'high']),
    ('cause', ['maintenance', 'network', 'hardware', 'weather']),
    ('is_up', ['0', '1']),
    ('is_active', ['0', '1'])
) AS lists(column_name, accepted)
