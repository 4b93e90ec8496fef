SELECT * FROM {{_osd}}
