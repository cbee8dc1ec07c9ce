FROM route_spans
