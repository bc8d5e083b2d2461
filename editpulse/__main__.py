from editpulse.cli import main

main()
