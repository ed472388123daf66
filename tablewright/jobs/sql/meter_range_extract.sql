SELECT meter_id, dt, kwh, peak_kw FROM power_meter_days WHERE dt BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
